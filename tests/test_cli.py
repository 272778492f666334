import subprocess
import sys

from folders import tables


def test_cli_builds_articles(tmp_path):
    out = tmp_path / "out"
    d = tables("sf0.001")
    run = subprocess.run([sys.executable, "-m", "feedline", "build-articles", "--tables", d, "--out", str(out), "--target", "dev"],
                         capture_output=True, text=True, timeout=600)
    assert run.returncode in (0, 1), run.stderr[-2000:]
    assert '"core_schema": "tmp_feeds"' in run.stdout
    assert (out / "test_results").exists()


def test_cli_rejects_unknown_jobs():
    run = subprocess.run([sys.executable, "-m", "feedline", "nope", "--out", "/x"], capture_output=True, text=True, timeout=120)
    assert run.returncode == 2 and "invalid choice" in run.stderr


def test_cli_loads_artifacts_and_merges_exports(tmp_path):
    (tmp_path / "m.json").write_text('{"nodes": {"model.a.b": {"resource_type": "model", "package_name": "a", "name": "b"}}}')

    def run(*arguments):
        done = subprocess.run([sys.executable, "-m", "feedline", *arguments], capture_output=True, text=True, timeout=600)
        assert done.returncode == 0, done.stderr[-2000:]
        return done.stdout

    assert '{"manifest": 1}' in run("load-artifacts", "--manifest", str(tmp_path / "m.json"), "--out", str(tmp_path / "artifacts"))
    merge = ["merge-exports", "--tables", tables("sf0.001"), "--out", str(tmp_path / "exports")]
    assert "inserted" in run(*merge) and '{"kept": ' in run(*merge)


def test_cli_keeps_the_catalog_up(tmp_path):
    def run(job, *arguments):
        command = [sys.executable, "-m", "feedline", job, "--tables", tables("sf0.001"), "--out", str(tmp_path / job), *arguments]
        return subprocess.run(command, capture_output=True, text=True, timeout=600)

    assert run("roll-back").returncode == 2  # whose records, and since when?
    for job, *arguments in (["roll-back", "--emitter", "model-artifacts", "--since", "2026-03-01"], ["refresh-articles"]):
        done = run(job, *arguments)
        assert done.returncode in ((0, 1) if job == "refresh-articles" else (0,)), done.stderr[-2000:]
    assert (tmp_path / "roll-back" / "change_log").exists() and (tmp_path / "refresh-articles" / "raw").exists()
