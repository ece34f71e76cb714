"""Day and month boundaries are taken in UTC whatever the session zone."""
import pytest

from orchard.plans import profiles, reference_sql
from orchard.streaming import jobs as J
from tests.compare import assert_same
from tests.conftest import data_root


@pytest.mark.parametrize("job", [profiles.late_review_report, profiles.reviews_per_month,
                                 J.stream_daily_business_counts, J.stream_trending_businesses,
                                 J.stream_late_review_counts],
                         ids=lambda j: j.__name__)
def test_results_do_not_follow_session_zone(spark, job):
    base = f"{data_root()}/sf0.01"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        rows = job(spark, base).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same(spark.createDataFrame(rows, job(spark, base).schema), base,
                reference_sql(job.__name__))
