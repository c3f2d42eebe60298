"""Rank uncontacted leads by their predicted probability of a human reply."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.ml.model import ReplyModel
from coldtrail.operators.ranking import add_row_numbers
from coldtrail.operators.skew import lookup_join
from coldtrail.plans.marts import lead_features
from coldtrail.storage.scratch import materialize


def uncontacted_leads(dim_lead: DataFrame, fact_sends: DataFrame) -> DataFrame:
    """Return current leads that have an email address and no sends to either the lead or that address."""
    contactable = dim_lead.filter("is_current AND contact_email IS NOT NULL")
    uncontacted = contactable.join(
        fact_sends.select("slug").distinct(), "slug", "left_anti"
    )
    recipients = fact_sends.selectExpr(
        "address AS contact_email", "true AS mailed"
    ).distinct()
    joined = lookup_join(
        uncontacted,
        recipients,
        ["contact_email"],
        "left",
        spread_by="slug",
        key_source=contactable,
    )
    return joined.filter("mailed IS NULL").drop("mailed")


def most_common_campaign(training_df: DataFrame) -> str | None:
    """Return the most common first-touch campaign in the training set, or None if the set is empty."""
    top_row = (
        training_df.groupBy("campaign_id")
        .count()
        .orderBy(F.desc("count"), "campaign_id")
        .first()
    )
    return top_row.campaign_id if top_row else None


def rank_leads(
    leads: DataFrame, model: ReplyModel | None, campaign_id: str | None
) -> DataFrame:
    """Rank lead versions by descending score for a planned campaign. Return no rows if ``model`` is None."""
    campaign_col = F.lit(campaign_id).cast("string").alias("campaign_id")
    if model is None:
        scored = leads.filter("false").selectExpr("*", "double(NULL) AS score")
    else:
        candidates = leads.select(
            "slug", "contact_email", campaign_col, *lead_features("contact_email")
        )
        scored = model.score(materialize(candidates), keep=["contact_email"])
    scores = materialize(scored.select("slug", "contact_email", campaign_col, "score"))
    return add_row_numbers(scores, "position", [F.desc("score"), "slug"], start=1)
