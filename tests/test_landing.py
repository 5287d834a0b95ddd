"""How logs land: once per delivery, without copies of what is stored, and in as many files as the input has."""

from pyspark.sql import functions as F

from moneyweave.plans.enrichment import RunOutputs, land
from moneyweave.sources.tables import distinct_deliveries, read_log, without_copies
from moneyweave.streaming import jobs


def test_payloads_are_kept_for_invalid_messages_only(spark, made_up, tmp_path):
    out = RunOutputs(str(tmp_path / "run"))
    decoded = land(spark, made_up, out)
    held = spark.read.parquet(out.path("quarantine"))
    assert held.where("payload is null and error != 'tombstone'").isEmpty()
    for topic, rows in decoded.items():
        log = spark.read.parquet(f"{made_up}/{topic}_log.parquet").select("kafka_partition", "kafka_offset").distinct()
        assert "payload" not in rows.columns
        assert rows.count() + held.where(F.col("topic") == topic).count() == log.count()
    assert spark.read.option("recursiveFileLookup", True).parquet(out.path("landed")).where("error is null").isEmpty()


def test_a_day_is_fed_from_several_files_in_one_micro_batch(spark, made_up):
    fed = []

    def step(spark, raw, prev, state_dir, out_dir, close):
        days = [row[0] for row in raw.select(F.to_date("arrived_at")).distinct().collect()]
        fed.append(days)

    root = jobs._stream(spark, made_up, step, by_day=True, close=False)
    assert all(len(days) == 1 for days in fed) and fed == sorted(fed)
    files = spark.read.option("recursiveFileLookup", True).parquet(f"{root}/source").inputFiles()
    assert len(files) > len(fed)


def test_only_copied_deliveries_are_gathered(spark, made_up, tmp_path):
    log = read_log(spark, made_up, "wallet")
    for name, rows in {"few": log, "all": log.union(log), "none": distinct_deliveries(log)}.items():
        single = without_copies(rows, str(tmp_path / name))
        assert sorted(map(tuple, single.collect())) == sorted(map(tuple, distinct_deliveries(rows).collect()))
    assert spark.read.parquet(str(tmp_path / "few")).count() == 3
