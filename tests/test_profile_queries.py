import pytest

from orchard.plans import profiles as P
from orchard.plans import reference_sql
from tests.compare import assert_same
from tests.conftest import data_root

QUERIES = [
    P.reviews_per_month, P.user_activity_profile, P.business_profile, P.city_ratings_by_year,
    P.top_businesses_per_city, P.state_ratings, P.category_ratings,
    P.rating_distribution_by_city, P.late_review_report, P.vote_leaders, P.orphan_reviews,
    
    
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, scale):
    base = f"{data_root()}/{scale}"
    assert_same(query(spark, base), base, reference_sql(query.__name__))
