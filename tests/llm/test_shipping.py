import subprocess
import sys
from pathlib import Path

from pyspark import SparkFiles

from churnmart.llm.shipping import ship_library


def test_ship_library_is_idempotent_and_archive_is_importable(spark, tmp_path):
    ship_library(spark)
    ship_library(spark.newSession())
    (archive,) = Path(SparkFiles.getRootDirectory()).glob("churnmart-*.zip")
    script = "import sys; sys.path.insert(0, sys.argv[1]); import churnmart.llm.ppm as m; print(m)"
    stdout = subprocess.check_output(
        [sys.executable, "-c", script, archive], cwd=tmp_path, text=True
    )
    assert archive.name in stdout
