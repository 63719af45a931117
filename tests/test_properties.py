"""Properties: a server's rows do not depend on other servers or on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from estatelens.operators import executions as ex
from estatelens.plans import metadata
from estatelens.sources.tables import SCHEMAS, Estate
from tests.compare import normalized

REPORTS = ["tables_without_pk", "data_dictionary", "db_permissions", "dependencies", "table_sizes", "agent_jobs"]


def _only_server(spark, source_dir: str, server_id: int) -> Estate:
    est = Estate(spark, source_dir)
    for name in SCHEMAS:
        est._cache[name] = est.table(name).filter(F.col("server_id") == server_id)
    return est


def test_each_server_alone_gives_its_own_rows(spark, sf_small):
    whole, _, _ = metadata.metadata_reports(Estate(spark, sf_small))
    servers = [r["server_id"] for r in Estate(spark, sf_small).sql_instances.collect()]
    assert len(servers) > 1
    for server in servers:
        alone, _, _ = metadata.metadata_reports(_only_server(spark, sf_small, server))
        for name in REPORTS:
            mine = whole[name].filter(F.col("server_id") == server)
            assert normalized(alone[name].collect()) == normalized(mine.collect()), (name, server)


def test_results_do_not_depend_on_shuffle_partitions(spark, sf_small):
    def snapshot():
        reports, _, _ = metadata.metadata_reports(Estate(spark, sf_small))
        rows = {name: normalized(reports[name].collect()) for name in REPORTS}
        feed = Estate(spark, sf_small).etl_executions
        rows["busiest_packages"] = normalized(ex.busiest_packages(feed).collect())
        rows["long_running_executions"] = normalized(ex.long_running_executions(feed).collect())
        return rows

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = snapshot()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
