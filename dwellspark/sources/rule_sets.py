"""Rule-set documents: JSON objects `{rule_id: {param: value}}`.

Documents are parsed strictly, with numbers kept as written, into one row per rule parameter. A rule set is
small, fixed-size configuration, so the rules of the chosen set are then collected to the
driver and compiled into column expressions; the telemetry itself never leaves the executors.
"""

from __future__ import annotations

import json
import logging
import sys
from dataclasses import dataclass, field

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellspark import config
from dwellspark.functions.text import category_of

log = logging.getLogger(__name__)

DOC_SCHEMA = "map<string, map<string, string>>"

# `parse_document` runs in Python workers, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class InvalidRuleSet(ValueError):
    """A rule-set document that does not parse, or a set id that does not exist."""


@dataclass(frozen=True)
class Rule:
    """One rule of a rule set: its id, category and parameters as text."""

    set_id: str
    rule_id: str
    params: dict[str, str] = field(hash=False, compare=False)

    @property
    def category(self) -> str:
        return self.rule_id.split("-", 1)[0]

    @property
    def spec(self) -> config.Category:
        return config.CATEGORIES[self.category]

    def number(self, name: str) -> float | None:
        """A numeric threshold; numbers written as strings are accepted."""
        value = self.params.get(name)
        try:
            return float(value) if value is not None else None
        except ValueError:
            return None

    def text(self, name: str) -> str | None:
        return self.params.get(name)


def parse_document(doc: str | None) -> dict[str, dict[str, str | None]] | None:
    """Rules of a document; None unless it is one JSON object whose values are all objects."""
    def no_constant(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    def as_text(value: object) -> str | None:
        return value if value is None or isinstance(value, str) else json.dumps(value, ensure_ascii=False)

    try:
        rules = json.loads(doc or "", parse_int=str, parse_float=str, parse_constant=no_constant)
    except ValueError:
        return None
    if not isinstance(rules, dict) or not all(isinstance(params, dict) for params in rules.values()):
        return None
    return {rule: {name: as_text(value) for name, value in params.items()} for rule, params in rules.items()}


def parsed_documents(rule_sets: DataFrame) -> DataFrame:
    """Every document with `rules` (parsed map, NULL when invalid) and a `valid` flag.

    Valid means the text is one JSON object whose values are all objects.
    """
    rules = F.udf(parse_document, DOC_SCHEMA)("doc")
    return rule_sets.select("set_id", "plant_id", "purpose", "issued_at", "doc", rules.alias("rules")) \
        .withColumn("valid", F.col("rules").isNotNull())


def invalid_documents(rule_sets: DataFrame) -> DataFrame:
    """Documents that do not parse, with set id and purpose."""
    return (parsed_documents(rule_sets).where(~F.col("valid"))
            .select("set_id", "plant_id", "purpose", F.lit("not a JSON object of objects").alias("reason")))


def _required_params() -> F.Column:
    pairs = []
    for name, cat in config.CATEGORIES.items():
        pairs += [F.lit(name), F.array(*[F.lit(p) for p in cat.params])]
    return F.create_map(*pairs)


def validate_rule_sets(rule_sets: DataFrame) -> DataFrame:
    """One row per set, rule and parameter of every valid document, with any problem.

    problem: NULL, 'unknown_category' or 'missing_parameter' (a parameter the category needs
    is absent or null). A rule without parameters gives no row.
    """
    docs = parsed_documents(rule_sets).where(F.col("valid"))
    rules = docs.select("set_id", F.explode("rules").alias("rule_id", "params"))
    known = F.lit(list(config.CATEGORIES)).cast("array<string>")
    category = category_of("rule_id")
    present = F.map_keys(F.map_filter("params", lambda k, v: v.isNotNull()))
    missing = F.size(F.array_except(F.coalesce(_required_params()[category],
                                               F.array().cast("array<string>")), present)) > 0
    problem = (F.when(~F.array_contains(known, category), F.lit("unknown_category"))
               .when(missing, F.lit("missing_parameter")))
    checked = rules.select("set_id", "rule_id", category.alias("category"), "params",
                           problem.alias("problem"))
    return checked.select("set_id", "rule_id", "category",
                          F.explode("params").alias("param", "value"), "problem")


def rules_of(validated: DataFrame, set_ids: list[str] | None = None) -> list[Rule]:
    """Collect the usable rules of some sets (all when None) from `validate_rule_sets` rows.

    Rules of unknown categories or with a missing parameter are skipped with a warning.
    """
    rows = validated if set_ids is None else validated.where(F.col("set_id").isin(*set_ids))
    grouped: dict[tuple[str, str], dict] = {}
    problems: dict[tuple[str, str], str | None] = {}
    for r in rows.collect():
        key = (r["set_id"], r["rule_id"])
        grouped.setdefault(key, {})
        grouped[key][r["param"]] = r["value"]
        problems[key] = r["problem"]
    rules = []
    for (set_id, rule_id), params in sorted(grouped.items()):
        problem = problems[(set_id, rule_id)]
        if problem is not None:
            log.warning("rule %s of set %s skipped: %s", rule_id, set_id, problem)
            continue
        rules.append(Rule(set_id, rule_id, params))
    return rules


def load_rule_set(rule_sets: DataFrame, set_id: str) -> list[Rule]:
    """Usable rules of one set; raises InvalidRuleSet if the set is absent or does not parse."""
    docs = parsed_documents(rule_sets.where(F.col("set_id") == set_id)).select("valid").collect()
    if not docs:
        raise InvalidRuleSet(f"rule set {set_id!r} not found")
    if not all(d["valid"] for d in docs):
        raise InvalidRuleSet(f"rule set {set_id!r} is not a JSON object of rule objects")
    return rules_of(validate_rule_sets(rule_sets.where(F.col("set_id") == set_id)))
