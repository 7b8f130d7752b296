from sparkloom.session import checkpoint_root, scale_conf, scratch_path


def test_scale_conf_bounds():
    small = scale_conf(10 << 20, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_conf(100 << 40, total_cores=4000)
    assert big["spark.sql.shuffle.partitions"] == "100000"
    mid = scale_conf(1 << 40, total_cores=400)
    assert mid["spark.sql.shuffle.partitions"] == "2048"


def test_scratch_paths_are_fresh(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root.rstrip("/"))
