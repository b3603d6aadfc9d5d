"""Jobs run in a session that has no settings but those given to it."""

import os
import subprocess
import sys

SCRIPT = """
import sys
from facturaflow.operators.relational import assign_batches
from facturaflow.session import build_session, checkpoint_root
given = sys.argv[1:]
spark = build_session("local[2]", conf={"spark.sql.shuffle.partitions": "3"}, checkpoint_dir=(given or [None])[0])
try:
    rows = assign_batches(spark.range(10), 4, ["id"]).collect()
    print("BATCHES", sorted((r.id, r.batch) for r in rows) == [(i, i // 4) for i in range(10)])
    print("ROOT", checkpoint_root(spark) == given[0])
except RuntimeError as e:
    print("REFUSED", "checkpoint_dir" in str(e))
"""


def run(tmp_path, *given):
    (tmp_path / "conf").mkdir()
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path / "conf"), "PYTHONPATH": root}
    env.pop("PYSPARK_SUBMIT_ARGS", None)
    return subprocess.run([sys.executable, "-c", SCRIPT, *given], env=env, capture_output=True, text=True,
                          timeout=120).stdout


def test_checkpoint_folder_is_an_argument(tmp_path):
    out = run(tmp_path, str(tmp_path / "shared"))
    assert "BATCHES True" in out and "ROOT True" in out


def test_missing_checkpoint_folder_is_named(tmp_path):
    assert "REFUSED True" in run(tmp_path)
