"""Table integrity: the schema's not-null, key, value, length and reference rules.

Parquet tables carry no constraints, so each declared rule becomes a whole-table check
that counts the rows breaking it.  All row-level rules of one table (not-null, value and
length) are evaluated in a single aggregate pass over that table.  Keys and references are
counted together in one more pass: each value is one row after combining map-side, so a hot
value does no harm, and its counts tell repeated keys and missing parents alike.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmetrics.schema import (
    DOMAIN_RULES,
    LENGTH_LIMITS,
    PRIMARY_KEYS,
    REFERENCES,
    REQUIRED_COLUMNS,
    TABLE_SCHEMAS,
    UNIQUE_KEYS,
    DomainRule,
)
from reelmetrics.session import stored

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rule_kind", T.StringType()),
    T.StructField("rule_columns", T.StringType()),
    T.StructField("violations", T.LongType()),
])


def domain_violation(rule: DomainRule) -> Column:
    """True when a non-NULL value breaks the rule; text compares exactly."""
    c = F.col(rule.column)
    if rule.kind == ">=":
        ok = c >= F.lit(rule.values[0])
    elif rule.kind == ">":
        ok = c > F.lit(rule.values[0])
    elif rule.kind == "between":
        ok = c.between(rule.values[0], rule.values[1])
    elif rule.kind == "in":
        ok = c.isin(*rule.values)
    else:
        raise ValueError(f"unknown rule kind {rule.kind}")
    return c.isNotNull() & ~ok


def length_violation(column: str, limit: int) -> Column:
    """True when the value, without trailing spaces, has more than ``limit`` code points."""
    return F.char_length(F.rtrim(F.col(column))) > F.lit(limit)


def _rule_specs(table: str, kinds: tuple[str, ...]) -> list[tuple[str, str]]:
    """(kind, column) of every row-level rule of ``table`` among ``kinds``, in schema order."""
    specs: list[tuple[str, str]] = []
    if "not_null" in kinds:
        specs += [("not_null", c) for c in REQUIRED_COLUMNS.get(table, ())]
    if "domain" in kinds:
        specs += [("domain", r.column) for r in DOMAIN_RULES if r.table == table]
    if "length" in kinds:
        specs += [("length", c) for t, c, _ in LENGTH_LIMITS if t == table]
    return specs


def _violation(table: str, kind: str, column: str) -> Column:
    if kind == "not_null":
        return F.col(column).isNull()
    if kind == "domain":
        return domain_violation(next(r for r in DOMAIN_RULES if r.table == table and r.column == column))
    return length_violation(column, next(n for t, c, n in LENGTH_LIMITS if t == table and c == column))


def _row_rules(table: str, kinds: tuple[str, ...]) -> list[tuple[str, str, Column]]:
    return [(kind, col, _violation(table, kind, col)) for kind, col in _rule_specs(table, kinds)]


def _row_rule_counts(tables: Mapping[str, DataFrame], kinds: tuple[str, ...]) -> DataFrame | None:
    """One aggregate pass per table counting every row-level rule of the given kinds."""
    parts = []
    for table in TABLE_SCHEMAS:
        rules = _row_rules(table, kinds)
        if not rules or table not in tables:
            continue
        counts = tables[table].agg(
            *[F.count_if(expr).alias(f"r{i}") for i, (_, _, expr) in enumerate(rules)]
        )
        rows = F.explode(F.array(*[
            F.struct(
                F.lit(table).alias("table_name"), F.lit(kind).alias("rule_kind"),
                F.lit(col).alias("rule_columns"), F.col(f"r{i}").cast("long").alias("violations"),
            )
            for i, (kind, col, _) in enumerate(rules)
        ]))
        parts.append(counts.select(rows.alias("r")).select("r.*"))
    return _union(parts)


def _key_uses(tables: Mapping[str, DataFrame]) -> list[tuple[str, str, int, tuple[str, ...]]]:
    """(table, key, place, columns) of every key and reference: place 0 holds the key's own rows, the others refer to it."""
    uses = [(table, f"{table}.{','.join(keys)}", 0, keys) for table, keys in UNIQUE_KEYS if table in tables]
    places: dict[str, int] = {}
    for ref in REFERENCES:
        key = f"{ref.parent}.{ref.key}"
        places[key] = places.get(key, 0) + 1
        if ref.child in tables and ref.parent in tables:
            uses.append((ref.child, key, places[key], (ref.column,)))
    return uses


def _key_counts(tables: Mapping[str, DataFrame], kinds: tuple[str, ...] = ("unique", "foreign_key")) -> DataFrame | None:
    """Repeated keys and references without a parent, from one scan of each table.

    Every value is counted once by the places that use it: its own rows tell whether it is repeated,
    and a value without own rows is missing for all rows that refer to it.
    """
    uses = _key_uses(tables)
    if "foreign_key" not in kinds:
        uses = [use for use in uses if use[2] == 0]
    elif "unique" not in kinds:
        referred = {key for _, key, place, _ in uses if place}
        uses = [use for use in uses if use[1] in referred]
    if not uses:
        return None
    # Keys are told apart by number: a name would take much of the memory that each value needs.
    numbers = {key: number for number, key in enumerate(dict.fromkeys(use[1] for use in uses))}
    parts = []
    for table in dict.fromkeys(use[0] for use in uses):
        values = []
        for _, key, place, columns in (use for use in uses if use[0] == table):
            text = isinstance(TABLE_SCHEMAS[table][columns[0]].dataType, T.StringType)
            first, second = F.col(columns[0]), F.col(columns[-1])
            values.append(F.when(first.isNotNull() & second.isNotNull(), F.struct(
                F.lit(numbers[key]).alias("key"), F.lit(place).alias("place"),
                (F.lit(None) if text else first).cast("long").alias("first"),
                (second if len(columns) > 1 else F.lit(None)).cast("long").alias("second"),
                (first if text else F.lit(None)).cast("string").alias("text"),
            )))
        parts.append(tables[table].select(F.explode(F.array(*values)).alias("value")).where("value is not null").select("value.*"))
    places = range(max(use[2] for use in uses) + 1)
    per_value = _union(parts).groupBy("key", "first", "second", "text").agg(
        *[F.count_if(F.col("place") == i).alias(f"n{i}") for i in places])
    found = per_value.groupBy("key").agg(
        F.count_if(F.col("n0") > 1).alias("v0"), *[F.sum(F.when(F.col("n0") == 0, F.col(f"n{i}"))).alias(f"v{i}") for i in places[1:]])
    rules = [
        F.struct(F.lit(numbers[key]).alias("key"), F.lit(place).alias("place"), F.lit(table).alias("table_name"),
                 F.lit(kind).alias("rule_kind"), F.lit(",".join(columns)).alias("rule_columns"))
        for table, key, place, columns in uses if (kind := "foreign_key" if place else "unique") in kinds
    ]
    return (
        found.sparkSession.range(1, numPartitions=1).select(F.inline(F.array(*rules)))
        .join(found.select("key", F.posexplode(F.array(*[f"v{i}" for i in places])).alias("place", "violations")), ["key", "place"], "left")
        .select("table_name", "rule_kind", "rule_columns", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))
    )


def _union(parts: list[DataFrame]) -> DataFrame | None:
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    return out


def _drop_kind(df: DataFrame) -> DataFrame:
    return df.select("table_name", "rule_columns", "violations")


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count of every required column, one row per column, zeros included."""
    return _drop_kind(_row_rule_counts(tables, ("not_null",)))


def check_domain(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows breaking each of the thirteen value rules; NULL passes."""
    return _drop_kind(_row_rule_counts(tables, ("domain",)))


def check_length(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Values longer than each of the nine length limits after trailing spaces are removed."""
    return _drop_kind(_row_rule_counts(tables, ("length",)))


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL key values held by more than one row, per primary or unique key."""
    return _drop_kind(_key_counts(tables, ("unique",)))


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference finds no parent, per reference."""
    return _drop_kind(_key_counts(tables, ("foreign_key",)))


def integrity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violation count of every declared rule, with its kind, zeros included."""
    parts = [
        _row_rule_counts(tables, ("not_null", "domain", "length")),
        _key_counts(tables),
    ]
    return _union([p for p in parts if p is not None])


def tag_rows(
    rows: DataFrame, table: str, parents: Mapping[str, DataFrame], missing: Mapping[str, str] | None = None
) -> DataFrame:
    """Each row of ``table`` with the first rule it breaks as ``reason``, NULL if it can be kept.

    In order: not_null; domain; length; a reference without a row in ``parents`` (missing_parent,
    or the name that ``missing`` gives for the column); repeat, for all but one of the rows with
    the same primary key; unique, for a value that a row with a lower key holds too.  Of repeated
    rows the one with the smallest values stays, whatever their order.

    Rows are never shuffled by a reference or a key to be judged: the few values without a parent
    and the few repeated keys are found first, and stored so that Spark broadcasts them if small.
    """
    columns, key = rows.columns, list(PRIMARY_KEYS[table])
    rules = [
        F.when(functools.reduce(Column.__or__, [F.coalesce(test, F.lit(False)) for _, _, test in found]), kind)
        for kind in ("not_null", "domain", "length") if (found := _row_rules(table, (kind,)))
    ]
    tagged = rows.withColumn("_at", F.monotonically_increasing_id())
    for ref in REFERENCES:
        if ref.child == table:
            orphan = f"_{ref.column}"
            known = parents[ref.parent].select(F.col(ref.key).alias(orphan))
            orphans = stored(rows.select(F.col(ref.column).alias(orphan)).distinct().join(known, orphan, "left_anti"), "orphans")
            tagged = tagged.join(orphans, F.col(ref.column) == F.col(orphan), "left")
            rules.append(F.when(F.col(orphan).isNotNull(), (missing or {}).get(ref.column, "missing_parent")))
    tagged = tagged.select(*columns, "_at", F.coalesce(*rules).alias("reason"))

    valid = tagged.where(F.col("reason").isNull())
    repeated = stored(valid.groupBy(*key).agg(F.count("*").alias("_n")).where(F.col("_n") > 1).drop("_n"), "repeated")
    kept = stored(valid.join(repeated, key).groupBy(*key).agg(F.min(F.struct(*columns, "_at")).alias("_kept"))
                  .select(*key, F.col("_kept._at").alias("_kept")), "kept")
    tagged = tagged.join(kept, key, "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("_at") != F.col("_kept"), "repeat")))
    for name, (column, *_) in UNIQUE_KEYS[len(PRIMARY_KEYS):]:
        if name == table:
            taken = stored(
                tagged.where(F.col("reason").isNull()).groupBy(column)
                .agg(F.min(key[0]).alias("_owner"), F.count("*").alias("_n")).where(F.col("_n") > 1).drop("_n"), "taken")
            tagged = tagged.join(taken, column, "left").withColumn(
                "reason", F.coalesce("reason", F.when(F.col(key[0]) != F.col("_owner"), "unique")))
    return tagged.select(*columns, "reason")


def quarantine_invalid_rows(
    watch_history: DataFrame, profiles: DataFrame, movies_shows: DataFrame
) -> DataFrame:
    """Tag each viewing record with the first schema rule it breaks, NULL when it is kept.

    Rules in order: not_null, domain, missing_profile, missing_content, repeat.
    """
    return tag_rows(
        watch_history, "watch_history", {"profiles": profiles, "movies_shows": movies_shows},
        {"profile_id": "missing_profile", "content_id": "missing_content"},
    )


# Reference SQL (DuckDB) over the tables registered as views under their own names.

def _sql_row_rules(kinds: tuple[str, ...]) -> str:
    selects = []
    for table in TABLE_SCHEMAS:
        for kind, col in _rule_specs(table, kinds):
            if kind == "not_null":
                cond = f"{col} IS NULL"
            elif kind == "domain":
                rule = next(r for r in DOMAIN_RULES if r.table == table and r.column == col)
                if rule.kind == "between":
                    ok = f"{col} BETWEEN {rule.values[0]} AND {rule.values[1]}"
                elif rule.kind == "in":
                    ok = f"{col} IN ({', '.join(repr(v) for v in rule.values)})"
                else:
                    ok = f"{col} {rule.kind} {rule.values[0]}"
                cond = f"{col} IS NOT NULL AND NOT ({ok})"
            else:
                limit = next(n for t, c, n in LENGTH_LIMITS if t == table and c == col)
                cond = f"length(rtrim({col}, ' ')) > {limit}"
            selects.append(
                f"SELECT '{table}' AS table_name, '{kind}' AS rule_kind, '{col}' AS rule_columns, "
                f"CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT) AS violations FROM {table}"
            )
    return "\nUNION ALL\n".join(selects)


def _sql_unique() -> str:
    selects = []
    for table, keys in UNIQUE_KEYS:
        cols = ", ".join(keys)
        present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        selects.append(
            f"SELECT '{table}' AS table_name, 'unique' AS rule_kind, '{','.join(keys)}' AS rule_columns, "
            f"CAST(COUNT(*) AS BIGINT) AS violations FROM "
            f"(SELECT {cols} FROM {table} WHERE {present} GROUP BY {cols} HAVING COUNT(*) > 1) d"
        )
    return "\nUNION ALL\n".join(selects)


def _sql_references() -> str:
    selects = []
    for r in REFERENCES:
        selects.append(
            f"SELECT '{r.child}' AS table_name, 'foreign_key' AS rule_kind, '{r.column}' AS rule_columns, "
            f"CAST(COUNT(*) AS BIGINT) AS violations FROM {r.child} c WHERE c.{r.column} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {r.parent} p WHERE p.{r.key} = c.{r.column})"
        )
    return "\nUNION ALL\n".join(selects)


def _without_kind(sql: str) -> str:
    return f"SELECT table_name, rule_columns, violations FROM ({sql}) x"


CHECK_NOT_NULL_SQL = _without_kind(_sql_row_rules(("not_null",)))
CHECK_DOMAIN_SQL = _without_kind(_sql_row_rules(("domain",)))
CHECK_LENGTH_SQL = _without_kind(_sql_row_rules(("length",)))
CHECK_UNIQUE_SQL = _without_kind(_sql_unique())
CHECK_FOREIGN_KEYS_SQL = _without_kind(_sql_references())
INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    [_sql_row_rules(("not_null", "domain", "length")), _sql_unique(), _sql_references()]
)

QUARANTINE_INVALID_ROWS_SQL = """
WITH t AS (
  SELECT w.*, row_number() OVER (ORDER BY profile_id NULLS FIRST, content_id NULLS FIRST, last_watched NULLS FIRST,
                                 progress_percentage NULLS FIRST) AS pos,
         CASE WHEN w.history_id IS NULL OR w.profile_id IS NULL OR w.content_id IS NULL THEN 'not_null'
              WHEN w.progress_percentage IS NOT NULL AND NOT (w.progress_percentage BETWEEN 0 AND 100) THEN 'domain'
              WHEN NOT EXISTS (SELECT 1 FROM profiles p WHERE p.profile_id = w.profile_id) THEN 'missing_profile'
              WHEN NOT EXISTS (SELECT 1 FROM movies_shows m WHERE m.content_id = w.content_id) THEN 'missing_content'
         END AS rule
  FROM watch_history w),
k AS (SELECT history_id, MIN(pos) AS keep FROM t WHERE rule IS NULL GROUP BY history_id)
SELECT t.history_id, t.profile_id, t.content_id, t.last_watched, t.progress_percentage,
       COALESCE(t.rule, CASE WHEN t.pos <> k.keep THEN 'repeat' END) AS reason
FROM t LEFT JOIN k ON t.history_id = k.history_id
"""
