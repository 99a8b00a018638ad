"""The shared folder for staged files, checkpoints and sinks."""

from tessera.session import run_dir, shared_root


def test_run_dirs_are_unique_and_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b
    assert a.startswith(root.rstrip("/") + "/runs/job-")
