"""Run ad hoc SQL queries against a stored warehouse, referencing relations by name instead of by path."""

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from coldtrail.errors import JobError
from coldtrail.quality.manifest import stored_relations
from coldtrail.storage.warehouse import Warehouse

# Sends, bounces and replies by month, campaign and lead tier at send time.
MONTHLY_OUTCOMES_BY_TIER = """
WITH answers AS (
    SELECT send_id, count(*) AS inbound, count_if(is_human_reply) AS human_replies
    FROM fact_replies
    GROUP BY send_id
)
SELECT
    day.month_start, send.campaign_id, campaign.campaign_name, lead.tier,
    count(*) AS emails_sent,
    count_if(send.bounced) AS bounced,
    coalesce(sum(answers.inbound), 0) AS inbound,
    coalesce(sum(answers.human_replies), 0) AS human_replies
FROM fact_sends AS send
JOIN dim_date AS day USING (date_day)
JOIN dim_lead AS lead USING (lead_key)
LEFT JOIN dim_campaign AS campaign USING (campaign_id)
LEFT JOIN answers USING (send_id)
GROUP BY ALL
"""


def register_views(warehouse: Warehouse) -> None:
    """Register each relation, as currently stored, as a temp view of the same name. Drop views of unbuilt ones."""
    for name, df in stored_relations(warehouse).items():
        if df is None:
            warehouse.spark.catalog.dropTempView(name)
        else:
            # Spark allows inserts into a view that is a plain scan, so add a no-op filter to make it read-only.
            df.filter("true").createOrReplaceTempView(name)


def run_query(spark: SparkSession, warehouse_dir: str, query: str) -> DataFrame:
    """Run a SQL query against the warehouse's latest build. Non-query statements are rejected."""
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(
            query.strip().rstrip(";")
        )
    except ParseException as error:
        raise JobError(f"not a query: {error.getMessage()}") from error
    register_views(Warehouse.existing(spark, warehouse_dir))
    return spark.sql(query)
