import pytest

from tallyhouse.sources.catalog import (
    create_database,
    create_external_table,
    drop_external_table,
    table_name,
)


def test_replacing_external_table_preserves_previous_files(spark, tmp_path):
    create_database(spark, "scratch")
    name = table_name("scratch", "numbers")
    df = spark.range(3)
    df.write.parquet(str(tmp_path / "full"))
    previous_df = create_external_table(spark, name, df.schema, str(tmp_path / "full"))
    create_external_table(spark, name, df.schema, str(tmp_path / "empty"))
    assert (previous_df.count(), spark.table(name).count()) == (3, 0)
    for _ in range(2):
        drop_external_table(spark, name)
    assert not spark.catalog.tableExists(name)


def test_managed_table_is_not_dropped(spark):
    spark.range(3).write.saveAsTable("owned")
    with pytest.raises(ValueError, match="not an external table"):
        drop_external_table(spark, "owned")
    assert spark.table("owned").count() == 3
