"""Catalog tables: replaced as a whole, shown through a view, recreated empty."""

from claimflow.plans import claim_tables
from claimflow.sources.catalog import merge_table, publish, replace_table
from claimflow.sources.tables import read_table
from claimflow.sources.workspace import list_dirs


def test_a_rerun_replaces_all_rows_and_the_view_shows_them(spark):
    first = publish(spark.range(5), "replaced_table", "replaced_view")
    assert first.count() == 5
    publish(spark.range(7, 9), "replaced_table", "replaced_view")
    assert [r["id"] for r in spark.table("replaced_view").orderBy("id").collect()] == [7, 8]
    replace_table(spark.sql("SELECT 'x' AS other"), "replaced_table")
    assert spark.table("replaced_table").columns == ["other"]


def test_recreated_claim_tables_are_empty_and_take_the_next_run(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = {(r["table_name"], r["column_name"]): r for r in claim_tables.refilled_claim_tables(spark, folder).collect()}
    records = read_table(spark, folder, "claim_records")
    assert len(found) == 38 + 37 + 39
    assert found["bronze", "policy_number"]["row_count"] == records.count()
    assert found["bronze", "insured_sex"]["value_count"] == records.where("insured_sex IS NOT NULL").count()
    assert found["bronze", "_rescued_data"]["value_count"] == 0
    assert found["gold", "prediction"]["value_count"] == found["silver", "auto_year"]["row_count"] > 0
    assert found["silver", "incident_date"]["data_type"] == "date"
    folders = claim_tables.recreate_claim_tables(spark)
    assert len(set(folders.values())) == 3
    assert {r["row_count"] for r in claim_tables.column_counts(spark).collect()} == {0}


def test_versions_outlive_a_training_and_the_alias_moves(spark):
    from claimflow.sources.registry import read_registry, register_version, resolve_one
    from claimflow.sources.workspace import new_run_folder

    registry = f"{new_run_folder(spark, 'test-registry')}/versions"
    assert register_version(spark, registry, "fraud", "/first", ["champion"]) == 1
    assert resolve_one(read_registry(spark, registry), "fraud", "champion") == (1, "/first")
    assert register_version(spark, registry, "fraud", "/second", ["champion"]) == 2
    assert resolve_one(read_registry(spark, registry), "fraud", "champion") == (2, "/second")


def test_merged_rows_are_written_once(spark):
    name = "merged_once"
    replace_table(spark.range(3).toDF("n"), name)
    kept = list_dirs(spark, spark.sparkContext.getCheckpointDir())
    merged = merge_table(name, spark.table(name).unionByName(spark.range(3, 5).toDF("n")))
    assert sorted(r.n for r in merged.collect()) == [0, 1, 2, 3, 4]
    assert [d for d in list_dirs(spark, spark.sparkContext.getCheckpointDir()) if d.startswith("rdd-")] == [d for d in kept if d.startswith("rdd-")]
