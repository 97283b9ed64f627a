"""Quality rules: text statistics, fixed limits, and robust multivariate outliers per language and source.

Everything is a DataFrame or SQL function, so Spark runs it inside the JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitlens.llm.storage import checkpoint

_SPACE = r"[\x20\x09-\x0D]+"
_NOT_SPACE = r"[^\x20\x09-\x0D]"
_SYMBOLS = r"[#*$%&|<>]+"
#: Words in a window that counts as repeated when it stands twice in one text.
WINDOW = 8
#: Share of a group's documents that centre and covariance are estimated from: the most central ones.
CENTRAL = 0.75
#: Refinements of the central share; none can make the covariance determinant larger.
STEPS = 2
#: A group's estimate is blended with its language's, and that with the estimate of all documents, as if so
#: many documents of the wider group belonged to it. So its own documents count the more, the more there are.
BORROWED = 1000
#: The fewer documents a table has, the less is known of their spread: the least variances grow by this over their number.
UNCERTAIN = 200
#: Squared distance beyond which a document is rejected. It lies far above the 99.9% point of the
#: normal case (18.5 in four dimensions), as real text has longer tails.
FARTHEST = 60.0
#: Variances are taken to be at least this, so that statistics that hardly vary in a group do not
#: reject a document for one stray symbol. The covariance of the central share is scaled up first.
_LEAST_VARIANCE = (1.0, 0.04, 0.02, 0.02)
_CENTRAL_SHRINKS = 1.5
_N = range(len(_LEAST_VARIANCE))
#: Groups whose values may be sent to every task: some megabytes at most.
MOST_SENT = 20_000


def _with_group_values(rows: DataFrame, values: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Give every row the values of its group; `values` is a written table of one row per group.

    Up to MOST_SENT groups go to every task, so a group that holds a third of all rows stays where it is.
    """
    return rows.join(F.broadcast(values) if values.count() <= MOST_SENT else values, keys, how)


def text_statistics(documents: DataFrame, *columns: str) -> DataFrame:
    """The named columns and word, symbol and repetition counts of every text. A null text has no words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: x.rlike(_NOT_SPACE)), lambda x: F.xxhash64(x))
    read = documents.select(*columns, words.alias("_words"), lines.alias("_lines"), (F.length(text) - F.length(F.regexp_replace(text, _SYMBOLS, ""))).cast("long").alias("n_symbols"))
    hashed = read.select(
        *columns,
        "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_h1"),
    )
    for size in (1, 2, 4):  # windows of 2, 4 and then 8 words, each from two of half the length
        runs = F.col(f"_h{size}")
        left = F.slice(runs, 1, F.greatest(F.size(runs) - size, F.lit(0)))
        right = F.slice(runs, size + 1, F.greatest(F.size(runs) - size, F.lit(0)))
        hashed = hashed.withColumn(f"_h{2 * size}", F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))).drop(f"_h{size}")
    windows = F.col(f"_h{WINDOW}")
    return hashed.withColumn(
        "n_repeat_words", F.when(F.size(F.array_distinct(windows)) < F.size(windows), _covered(windows)).otherwise(F.lit(0)).cast("long")
    ).drop(f"_h{WINDOW}")


def _covered(windows: Column) -> Column:
    """Words inside windows that occur more than once, each counted once."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    nothing = F.array(F.lit(None).cast("bigint"))

    def repeated(ordered: Column) -> Column:
        before = F.concat(nothing, ordered["h"])
        after = F.concat(F.slice(ordered["h"], 2, F.size(ordered)), nothing)
        marked = F.arrays_zip(ordered["h"].alias("h"), ordered["i"].alias("i"), before.alias("b"), after.alias("a"))
        return F.array_sort(F.filter(marked, lambda x: (x["h"] == x["b"]) | (x["h"] == x["a"]))["i"])

    def covered(starts: Column) -> Column:
        gaps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.least(F.lit(WINDOW), b - a))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + F.coalesce(gap, F.lit(WINDOW)))

    # Each transform over a one-element array names a value once, so that it is not computed again.
    return F.transform(F.transform(F.array(placed), repeated), covered)[0]


def quality_rules(documents: DataFrame, *, id_column: str = "doc_id") -> DataFrame:
    """Counts of every document, whether it breaks a fixed limit, and whether it is kept.

    Fixed limits: under 20 words, or over 30% of the words in repeated windows. Of the rest, a
    document goes if its vector of statistics lies far from its language's and source's centre,
    measured with a minimum-covariance-determinant estimate. The fewer documents a source has of a
    language, the more its estimate follows that of the language and of all documents; no number of
    documents changes the rule. A null text has no words and fails; a null language or source is a
    group of its own.
    """
    group = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    renamed = documents.select(F.col(id_column).alias("_id"), *group, "text")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counted = checkpoint(text_statistics(renamed, "_id", "lang", "source").withColumn("base_failed", failed))

    per_word = 1 / F.greatest(F.col("n_words"), F.lit(1))
    vector = (F.log1p("n_words"), F.col("word_chars") * per_word, F.log1p(10 * F.col("n_symbols") * per_word), F.col("n_repeat_words") * per_word)
    placed = counted.withColumns({f"_v{i}": v.cast("double") for i, v in enumerate(vector)})
    levels = ((0, F.col("lang"), F.col("source")), (1, F.col("lang"), F.lit("")), (2, F.lit(""), F.lit("")))
    enters = F.array(*(F.struct(F.lit(level).alias("level"), lang.alias("lang"), source.alias("source")) for level, lang, source in levels))
    entered = placed.where(~F.col("base_failed")).select(F.inline(enters), *(f"_v{i}" for i in _N))
    estimates = _factor(_blend(_central_moments(entered, ["level", "lang", "source"])), ["lang", "source"])
    judged = _with_group_values(placed, estimates, ["lang", "source"], "left").withColumn("distance", _distance())
    return judged.select(
        F.col("_id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= FARTHEST, F.lit(True))).alias("kept"),
        F.when(~F.col("base_failed"), F.col("distance")).alias("distance"),
    )


def _central_moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per group, the centre and covariance of its most central documents, and their number.

    The first central share is the one nearest to the medians; each refinement takes the share
    nearest under the estimate before. Only one row per group is kept between the steps.
    """
    start = rows.groupBy(*keys).agg(*(F.percentile_approx(f"_v{i}", [0.25, 0.5, 0.75], 1000).alias(f"_q{i}") for i in _N))
    spread = {f"_c{i}{i}": ((F.col(f"_q{i}")[2] - F.col(f"_q{i}")[0]) / 1.35) ** 2 for i in _N}
    none = {f"_c{i}{j}": F.lit(0.0) for i in _N for j in range(i)}
    moments = start.withColumns({f"_m{i}": F.col(f"_q{i}")[1] for i in _N} | spread | none)
    for _ in range(STEPS + 1):
        measured = _with_group_values(rows, _factor(moments, keys), keys).withColumn("_d", _distance())
        cuts = checkpoint(measured.groupBy(*keys).agg(F.percentile_approx("_d", CENTRAL, 1000).alias("_cut")))
        central = _with_group_values(measured, cuts, keys).where(F.col("_d") <= F.col("_cut"))
        means = [F.avg(f"_v{i}").alias(f"_m{i}") for i in _N]
        spreads = [(F.covar_pop(f"_v{i}", f"_v{j}") * _CENTRAL_SHRINKS).alias(f"_c{i}{j}") for i in _N for j in range(i + 1)]
        moments = central.groupBy(*keys).agg(F.count("*").alias("_n"), *means, *spreads)
    return checkpoint(moments)


def _blend(moments: DataFrame) -> DataFrame:
    """Per language and source, the moments of its own documents mixed with BORROWED ones of the wider group.

    A mixture spreads over both centres, so documents of a small group that differs are not far out,
    while a handful of odd ones weigh next to nothing.
    """
    pairs = [(i, j) for i in _N for j in range(i + 1)]
    names = [*(f"_m{i}" for i in _N), *(f"_c{i}{j}" for i, j in pairs)]

    def mix(own: DataFrame) -> DataFrame:
        """Mix the moments of each row with the wider ones beside them."""
        share = F.col("_n") / (F.col("_n") + BORROWED)
        apart = [F.col(f"_m{i}") - F.col(f"_m{i}_w") for i in _N]
        mixed = {name: share * F.col(name) + (1 - share) * F.col(f"{name}_w") for name in names}
        between = {f"_c{i}{j}": mixed[f"_c{i}{j}"] + share * (1 - share) * apart[i] * apart[j] for i, j in pairs}
        return checkpoint(own.select("lang", "source", *(value.alias(name) for name, value in (mixed | between).items())))

    every = moments.where("level = 2").first()  # one row, and none only if there are no documents
    known = every.asDict() if every else dict.fromkeys(["_n", *names], 1.0)
    for i in _N:
        known[f"_c{i}{i}"] += _LEAST_VARIANCE[i] * UNCERTAIN / known["_n"]
    languages = mix(moments.where("level = 1").withColumns({f"{name}_w": F.lit(known[name]) for name in names}))
    wider = languages.select("lang", *(F.col(name).alias(f"{name}_w") for name in names))
    return mix(_with_group_values(moments.where("level = 0"), wider, ["lang"]))


def _factor(moments: DataFrame, keys: list[str]) -> DataFrame:
    """Replace each group's covariance by its lower Cholesky factor."""
    for i in _N:
        for j in range(i + 1):
            rest = reduce(add, (F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}") for k in range(j)), F.lit(0.0))
            left = F.col(f"_c{i}{j}") - rest
            value = F.sqrt(F.greatest(left, F.lit(0.0)) + _LEAST_VARIANCE[i]) if i == j else left / F.col(f"_l{j}{j}")
            moments = moments.withColumn(f"_l{i}{j}", value)
    return checkpoint(moments.select(*keys, *(f"_m{i}" for i in _N), *(f"_l{i}{j}" for i in _N for j in range(i + 1))))


def _distance() -> Column:
    """Squared Mahalanobis distance of a row from its group's centre."""
    solved: list[Column] = []
    for i in _N:
        rest = reduce(add, (F.col(f"_l{i}{j}") * y for j, y in enumerate(solved)), F.lit(0.0))
        solved.append((F.col(f"_v{i}") - F.col(f"_m{i}") - rest) / F.col(f"_l{i}{i}"))
    return reduce(add, (y * y for y in solved))
