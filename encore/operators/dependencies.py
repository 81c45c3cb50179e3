"""Columns that determine others, found by refining groups of equal rows.

Rows that agree on a set of columns form groups. The set determines another column as far as each group
has a single value there, and identifies rows as far as each group has one row; whatever is left over
would have to be removed. Sets are tried by size. Once a set determines a column, no larger set
around it is asked about that column again, which keeps most sets from ever being counted.

Values are numbered first, so groups of long texts move as a few small numbers.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.keys import surrogate_identity

ROW = "*"


def _numbered(rows: DataFrame) -> DataFrame:
    """Rows with a number for each value, which is null where the value is."""
    stored = rows
    for name in stored.columns:
        column = f"`{name}`"
        values = stored.select(column).where(f"{column} IS NOT NULL").distinct()
        numbers = surrogate_identity(values, "_number").withColumn("_number", F.col("_number").cast("int"))
        rows = rows.join(numbers, name, "left").drop(name).withColumnRenamed("_number", name)
    return rows


def _counted(rows: DataFrame, sets: list[tuple[str, ...]], columns: list[str]) -> DataFrame:
    """Rows per group for several sets of columns at once; `_set` is the set's place in the list."""
    names = {c: f"`{c}`" for c in columns}
    listed = ", ".join("(" + ", ".join(names[c] for c in s) + ")" for s in sets)
    # The grouping id has a one for each column that is not in the set, the first column leading.
    ids = {sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in s): n for n, s in enumerate(sets)}
    every = ", ".join(names.values())
    found = rows.sparkSession.sql(f"SELECT {every}, grouping_id({every}) AS _id, count(*) AS _n FROM {{rows}} "
                                  f"GROUP BY {every} GROUPING SETS ({listed})", rows=rows)
    places = F.create_map(*[F.lit(x) for pair in ids.items() for x in pair])
    return found.withColumn("_set", places[F.col("_id").cast("int")]).drop("_id")


def column_dependencies(rows: DataFrame, percent: int = 5) -> DataFrame:
    """(determinant, determined, removed): the smallest column sets that determine a column or a row.

    rows holds no row twice and should be stored, as each size of sets reads it. Nulls are equal
    to each other. `removed` is the least number of rows to leave out, at most `percent` of all;
    determined is `*` where the set identifies rows. Names in determinant are in ascending order.
    """
    columns, total = sorted(rows.columns), rows.count()
    found: dict[tuple[tuple[str, ...], str], int] = {}
    groups_of: dict[tuple[str, ...], int] = {(): 1}
    rows = _numbered(rows).checkpoint() if total else rows

    def settled(determinant: tuple[str, ...], determined: str) -> bool:
        return any(d == determined and set(s) <= set(determinant) or d == ROW and set(s) < set(determinant)
                   for s, d in found)

    def implied(s: tuple[str, ...], without: str | None = None) -> str | None:
        """A column of s that the others determine in every row, so that it parts no group."""
        return next((d for (x, d), removed in found.items()
                     if not removed and d in s and d != without and set(x) <= set(s) - {d, without}), None)

    for size in range(1, len(columns) + 1):
        if not total:
            break
        # A set of this size tells whether it identifies rows, and whether all but one of its columns
        # determine that one.
        asked = {s: [c for c in s if not settled(tuple(x for x in s if x != c), c) and not implied(s, c)]
                 for s in combinations(columns, size)}
        # With an implied column a set has the groups, and the answers, that it has without it.
        same = {s: tuple(x for x in s if x != implied(s)) for s in asked if implied(s) and not settled(s, ROW)}
        groups_of |= {s: groups_of[smaller] for s, smaller in same.items()}
        sets = [s for s, determined in asked.items() if determined or not (s in same or settled(s, ROW))]
        if not sets:
            break
        split = F.create_map(*[x for n, s in enumerate(sets) for x in (F.lit(n), F.array(*map(F.lit, asked[s])).cast("array<string>"))])
        # Without a column, a set's groups join to larger ones, of which the most frequent value's rows stay:
        # one at least, so only groups of two rows or more have to be looked at again.
        parts = F.when(F.col("_n") > 1, split[F.col("_set")]).otherwise(F.array().cast("array<string>"))
        within = _counted(rows, sets, columns).withColumn("_d", F.explode(F.concat(F.array(F.lit(ROW)), parts))).groupBy(
            "_set", "_d", *[F.when((F.col("_d") != ROW) & (F.col("_d") != c), F.col(c)).alias(c) for c in columns]).agg(
            F.max("_n").alias("_n"), F.count(F.lit(1)).alias("_groups"))
        counts = {(sets[r["_set"]], r["_d"]): r for r in within.groupBy("_set", "_d").agg(
            F.sum(F.col("_n") - 1).alias("more"), F.sum("_groups").alias("groups")).collect()}
        groups_of |= {s: r["groups"] for (s, d), r in counts.items() if d == ROW}
        determined = {}
        for s in sets:
            for d in asked[s]:
                determinant = tuple(x for x in s if x != d)
                more = counts[s, d]["more"] if (s, d) in counts else 0
                determined[determinant, d] = total - groups_of[determinant] - more
        close = {key: removed for key, removed in determined.items() if 100 * removed <= percent * total}
        # All keys of this size are new, as none of them lies within another.
        keys = {(s, ROW): total - groups_of[s] for s in sets
                if not any(d == ROW and set(k) <= set(s) for k, d in found) and 100 * (total - groups_of[s]) <= percent * total}
        found |= close | keys
    return rows.sparkSession.createDataFrame([(list(s), d, removed) for (s, d), removed in found.items()],
                                             "determinant array<string>, determined string, removed long")
