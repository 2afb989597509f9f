"""Text record layouts used to exchange data between the stages of the recommendation pipeline."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    desc,
    forall,
    get,
    isnotnull,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from corater.functions.arithmetic import is_finite, round_to_float32
from corater.functions.parsing import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    matches,
    parse_integer,
    pushdown_barrier,
)


@dataclass(frozen=True)
class Layout(ABC):
    """A dataset's line format and the sort order that its readers expect."""

    name: str
    columns: tuple[str, ...]

    @abstractmethod
    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse the `line` column, adding the typed columns and a `well_formed` flag."""

    @abstractmethod
    def line(self) -> Column:
        """Serialize a typed row as a line of text."""

    @abstractmethod
    def values(self) -> list[Column]:
        """Return the columns cast to the types and precision that the text format preserves."""

    def key_text(self) -> Column:
        """Return the sort key as a string."""
        return col(self.columns[0]).cast("string")

    def order(self) -> list[Column]:
        """Return the expressions that define the global sort order of an export."""
        return [col(self.columns[0])]

    def rows(self, lines: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Parse the well-formed lines and select `passthrough_cols` followed by the typed columns."""
        return (
            self.parse(lines)
            .filter("well_formed")
            .select(*passthrough_cols, *self.columns)
        )


class _HistoryLayout(Layout):
    """`user<TAB>item:rating,item:rating,...`; any invalid entry makes the whole line malformed."""

    def parse(self, lines: DataFrame) -> DataFrame:
        def parse_entry(text: Column) -> Column:
            item_id = substring_index(text, ":", 1).try_cast("long").alias("item_id")
            rating = substring_index(text, ":", -1).try_cast("double").alias("rating")
            return when(
                matches(text, f"{INTEGER_PATTERN}:{NUMBER_PATTERN}"),
                struct(item_id, rating),
            )

        parts = split("line", "\t", 2)
        prefs = transform(split(get(parts, 1), ","), parse_entry)
        parsed = lines.select(
            "*", pushdown_barrier(user_id=parse_integer(get(parts, 0)), prefs=prefs)
        )
        all_entries_valid = forall(
            "prefs", lambda entry: entry.item_id.isNotNull() & is_finite(entry.rating)
        )
        return parsed.withColumn(
            "well_formed", isnotnull("user_id") & isnotnull("prefs") & all_entries_valid
        )

    def line(self) -> Column:
        entries = transform(
            "prefs", lambda entry: concat_ws(":", entry.item_id, entry.rating)
        )
        return concat_ws("\t", "user_id", array_join(entries, ","))

    def values(self) -> list[Column]:
        return [
            col("user_id").cast("long"),
            col("prefs").cast("array<struct<item_id: bigint, rating: double>>"),
        ]


@dataclass(frozen=True)
class _CellLayout(Layout):
    """Matrix entries with two ids and a `long`, `double` or `float` value, sorted numerically by the first id."""

    separators: tuple[str, str]
    value_type: str

    # Whether values may overflow, in which case Infinity and NaN are preserved rather than dropped.
    may_overflow: ClassVar[bool] = False

    def parse(self, lines: DataFrame) -> DataFrame:
        first_id, second_id, value = self.columns
        id_sep, value_sep = self.separators
        is_count = self.value_type == "long"
        fields = {
            first_id: substring_index("line", id_sep, 1).try_cast("long"),
            second_id: substring_index(
                substring_index("line", value_sep, 1), id_sep, -1
            ).try_cast("long"),
            value: substring_index("line", value_sep, -1).try_cast(
                "long" if is_count else "double"
            ),
        }
        value_pattern = (
            INTEGER_PATTERN
            if is_count
            else (
                f"(?:{NUMBER_PATTERN}|-?Infinity|NaN)"
                if self.may_overflow
                else NUMBER_PATTERN
            )
        )
        matches_format = matches(
            col("line"),
            f"{INTEGER_PATTERN}{id_sep}{INTEGER_PATTERN}{value_sep}{value_pattern}",
        )
        in_range = isnotnull(first_id) & isnotnull(second_id) & isnotnull(value)
        in_range &= is_finite(col(value).cast("double")) | self.may_overflow
        parsed = lines.select(
            "*", pushdown_barrier(well_formed=matches_format, **fields)
        )
        parsed = parsed.withColumn("well_formed", col("well_formed") & in_range)
        return (
            parsed.withColumn(value, round_to_float32(col(value)))
            if self.value_type == "float"
            else parsed
        )

    def line(self) -> Column:
        first_id, second_id, value = self.columns
        id_sep, value_sep = self.separators
        return concat_ws(
            value_sep, concat_ws(id_sep, first_id, second_id), self._spell(col(value))
        )

    def values(self) -> list[Column]:
        return [
            col(name).cast(dtype)
            for name, dtype in zip(self.columns, ("long", "long", self.value_type))
        ]

    def _spell(self, value: Column) -> Column:
        return value.cast(self.value_type).cast("string")


@dataclass(frozen=True)
class _PairKeyedCellLayout(_CellLayout):
    """Matrix entries sorted lexicographically by their composite key, so that `10:5` precedes `1:5`."""

    key_separator: str

    def key_text(self) -> Column:
        return concat_ws(self.key_separator, *self.columns[:2])

    def order(self) -> list[Column]:
        return [self.key_text()]


class _WeightLayout(_PairKeyedCellLayout):
    """Weights, with the most common values, 0 and 1, formatted without a decimal part."""

    def _spell(self, value: Column) -> Column:
        return (
            when(value == 0, "0").when(value == 1, "1").otherwise(super()._spell(value))
        )


class _ModelScoreLayout(_PairKeyedCellLayout):
    """Intermediate single-precision scores, which must still be ranked if they overflowed."""

    may_overflow = True


class _RankedListLayout(_CellLayout):
    """Recommendations sorted lexicographically by user id; line order within a user gives the rank."""

    may_overflow = True

    def order(self) -> list[Column]:
        return [self.key_text(), desc("score"), col("item_id")]


USER_VECTORS = _HistoryLayout("user_vectors", ("user_id", "prefs"))
ITEM_RATINGS = _CellLayout(
    "item_ratings", ("item_id", "user_id", "rating"), ("\t", ":"), "double"
)
COOCCURRENCE = _PairKeyedCellLayout(
    "cooccurrence", ("item_a", "item_b", "cnt"), (":", "\t"), "long", ":"
)
WEIGHTS = _WeightLayout(
    "weights", ("item_a", "item_b", "weight"), (":", "\t"), "float", ":"
)
PARTIALS = _PairKeyedCellLayout(
    "partials", ("user_id", "item_id", "contribution"), ("\t", ","), "double", ","
)
SCORES = _PairKeyedCellLayout(
    "scores", ("user_id", "item_id", "score"), ("\t", ","), "double", ","
)
MODEL_SCORES = _ModelScoreLayout(**vars(SCORES) | {"value_type": "float"})
RECOMMENDATIONS = _RankedListLayout(
    "recommendations", ("user_id", "item_id", "score"), ("\t", ","), "float"
)

LAYOUTS = {
    layout.name: layout
    for layout in (
        USER_VECTORS,
        ITEM_RATINGS,
        COOCCURRENCE,
        WEIGHTS,
        PARTIALS,
        SCORES,
        RECOMMENDATIONS,
    )
}
