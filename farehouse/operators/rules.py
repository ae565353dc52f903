"""Named validation rules. One rule set filters rows, gives rejection reasons and counts failures."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, expr, lit, when

from farehouse.operators.frames import aggregate_to_rows


@dataclass(frozen=True)
class Rule:
    """A SQL condition that a row must satisfy. A null result counts as a failure."""

    name: str
    condition: str

    def fails(self) -> Column:
        """Return a predicate that is true if the row fails this rule. It is never null."""
        return ~expr(self.condition).eqNullSafe(True)


@dataclass(frozen=True)
class RuleSet:
    """Validation rules in the order they are applied."""

    rules: tuple[Rule, ...]

    def passes(self) -> Column:
        """Combine the rules with a plain AND, so Spark can push the predicate down to the scan."""
        return expr(" AND ".join(f"({rule.condition})" for rule in self.rules))

    def fails(self) -> Column:
        """Return a predicate matching exactly the rows that a filter on `passes` drops."""
        return ~self.passes().eqNullSafe(True)

    def first_failure(self) -> Column:
        """Return the name of the first failed rule, or null if the row passes all rules."""
        return coalesce(*self._names_if_failed())

    def all_failures(self) -> Column:
        """Return the comma-separated names of all failed rules, in rule order."""
        return concat_ws(",", *self._names_if_failed())

    def _names_if_failed(self) -> list[Column]:
        return [when(rule.fails(), rule.name) for rule in self.rules]

    def funnel(self, df: DataFrame) -> DataFrame:
        """Return one row per rule with its input, dropped, output and failing row counts.

        The scan only counts rows by failure bitmask, with one bit per rule. Every metric is then
        a sum over those few distinct bitmasks.
        """
        bits = [1 << index for index in range(len(self.rules))]
        failure_bits = (
            f"if({r.condition}, 0, {bit})"
            for r, bit in zip(self.rules, bits, strict=True)
        )
        bitmask_counts_df = df.groupBy(
            expr(" | ".join(failure_bits)).alias("failed")
        ).count()

        def count_where(condition: str) -> Column:
            return expr(f"coalesce(sum(count) FILTER (WHERE {condition}), 0)")

        rule_metrics = (
            {
                "rule_no": lit(rule_no),
                "rule_name": lit(rule.name),
                "rows_in": count_where(f"failed & {bit - 1} = 0"),
                "rows_dropped": count_where(f"failed & {2 * bit - 1} = {bit}"),
                "rows_out": count_where(f"failed & {2 * bit - 1} = 0"),
                "rows_failing": count_where(f"failed & {bit} > 0"),
                "rows_failing_only": count_where(f"failed = {bit}"),
            }
            for rule_no, (rule, bit) in enumerate(
                zip(self.rules, bits, strict=True), start=1
            )
        )
        return aggregate_to_rows(bitmask_counts_df, [], rule_metrics)
