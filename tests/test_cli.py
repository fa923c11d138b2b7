"""The command-line runner knows every query and writes a result."""

import os
import subprocess
import sys

from starmart.cli import CATALOG


def test_catalog_functions_take_spark_and_a_folder():
    import inspect

    for name, fn in CATALOG.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "data_dir"], name


def test_runner_writes_a_report(small_dir, scratch):
    out = os.path.join(scratch, "totals")
    env = dict(os.environ)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env["PYTHONPATH"] = os.pathsep.join(p for p in [repo, env.get("PYTHONPATH", "")] if p)
    ckpt = os.path.join(scratch, "ckpt")
    subprocess.run(
        [sys.executable, "-m", "starmart", "monthly_control_totals", small_dir, "--out", out, "--format", "csv",
         "--master", "local[2]", "--conf", f"spark.checkpoint.dir={ckpt}"],
        check=True, env=env, timeout=600, capture_output=True,
    )
    parts = [n for n in os.listdir(out) if n.endswith(".csv")]
    assert parts
    with open(os.path.join(out, parts[0])) as f:
        assert f.readline().strip() == "year,month,lines,orders,units,revenue"


def test_sizing_grows_with_the_shuffle():
    from starmart.session import sizing_conf

    small = sizing_conf(10 * 1024**3)
    big = sizing_conf(20 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == 20 * 1024**4 // (256 * 1024**2)
