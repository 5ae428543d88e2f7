"""Search retailers by optional criteria. Values become literals in the query plan, which prevents SQL injection."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from tradeloom.functions.columns import all_of, holds
from tradeloom.functions.dates import between_dates
from tradeloom.functions.patterns import matches
from tradeloom.functions.text import fold, is_not_blank
from tradeloom.sources.catalog import quote_identifier
from tradeloom.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchCriteria:
    """Retailer search filters. Omitted criteria are skipped, and text matching ignores case and trailing spaces."""

    name: str | None = None
    name_like: str | None = None
    category_in: Sequence[str] | None = None
    category_not_in: Sequence[str] | None = None
    status: int | None = None
    has_email: bool | None = None
    created_from: date | None = None
    created_to: date | None = None

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse criteria from a JSON object such as {"name_like": "r%", "created_from": "2016-07-01"}."""
        raw = json.loads(text)
        parsed_dates = {
            name: date.fromisoformat(raw[name])
            for name in ("created_from", "created_to")
            if raw.get(name)
        }
        return cls(**raw | parsed_dates)

    def condition(self) -> Column:
        def isin_normalized(column: str, values: Sequence[str]) -> Column:
            return fold(column).isin([fold(lit(value)) for value in values])

        predicate_builders = [
            (self.name, lambda name: isin_normalized("retailer_name", [name])),
            (self.name_like, lambda pattern: matches("retailer_name", pattern)),
            (self.category_in, lambda names: isin_normalized("category", names)),
            (
                self.category_not_in,
                lambda names: col("category").isNotNull()
                & ~isin_normalized("category", names),
            ),
            (self.status, lambda status: col("status") == status),
            (self.has_email, lambda expected: holds(is_not_blank("email")) == expected),
        ]
        predicates = [
            build(value) for value, build in predicate_builders if value is not None
        ]
        return all_of(
            [
                *predicates,
                between_dates("created_at", self.created_from, self.created_to),
            ]
        )


class SearchResult(NamedTuple):
    """Matching rows tagged with a 1-based ``search_no``, and the match count for each search."""

    rows: DataFrame
    match_counts: list[int]


# Default searches. The fifth demonstrates that a SQL injection attempt is treated as a literal.
SAVED_SEARCHES = (
    SearchCriteria(name_like="r%"),
    SearchCriteria(name_like="_i%", category_in=("chemist", "kiosk"), status=1),
    SearchCriteria(
        name_like="%[0-9][^a-z]%",
        created_from=date(2016, 7, 1),
        created_to=date(2018, 6, 30),
    ),
    SearchCriteria(has_email=True, category_not_in=("grocer", "chemist")),
    SearchCriteria(name="x' or '1'='1"),
    SearchCriteria(),
)


def search_table(
    spark: SparkSession, table: str, searches: Sequence[SearchCriteria]
) -> SearchResult:
    """Run any number of searches in one scan of a retailer table or view, named like 'database.table'."""
    match_tags = [
        when(criteria.condition(), search_no)
        for search_no, criteria in enumerate(searches, 1)
    ]
    rows = spark.table(quote_identifier(*table.split("."))).withColumn(
        "search_no", explode(array(*match_tags))
    )
    rows = rows.filter(col("search_no").isNotNull())
    counts = dict(rows.groupBy("search_no").count().collect())
    return SearchResult(
        rows, [counts.get(search_no, 0) for search_no in range(1, len(searches) + 1)]
    )


def search_retailers(
    spark: SparkSession,
    data_dir: str,
    *,
    searches: Sequence[SearchCriteria] = SAVED_SEARCHES
) -> DataFrame:
    """Return the matching retailers for each search."""
    read_table(spark, data_dir, "retailers").createOrReplaceTempView(
        "searched_retailers"
    )
    result = search_table(spark, "searched_retailers", searches)
    log.info("matches per search: %s", result.match_counts)
    return result.rows.select("search_no", "retailer_id", "retailer_name", "category")
