"""Quality rules: fixed limits, then robust outliers among a population's texts.

A text is measured by how long its words are and how much of it is symbols,
capitals and marks, repeated lines and repeated words. Texts of one language
and source form a population. The minimum-covariance-determinant estimate finds
the half of a population that lies closest together and takes centre and
covariance from it alone, so up to half of the texts may be junk without moving
them. A text far from the centre, by Mahalanobis distance, is an outlier.

All steps are Spark expressions and aggregates; no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_uppercase, punctuation

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkvec.llm.shared import written

SYMBOLS = "#*$%&|<>"
_BLANKS = "\t\n\v\f\r "

#: The measures of a text, and the least spread that each is taken to have. Most texts
#: hold no symbols at all, and without it a single one would be infinitely far out.
LEAST_SPREAD = {"word_length": 0.05, "symbols": 0.05, "marks": 0.02, "repeated_lines": 0.1, "repeated_words": 0.1}
#: Half of a normal population in five dimensions has this share of its variance.
_HALF_VARIANCE = 0.522

#: Populations up to this number are broadcast, at about 250 bytes each.
MOST_BROADCAST = 100_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs more than once."""

    def among(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            _let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), covered)
        )

    def covered(windows: Column) -> Column:
        def again(w: Column, k: Column) -> Column:
            before = F.when(k > 0, F.get(windows, k - 1)["h"] == w["h"])
            return F.coalesce(before, F.lit(False)) | F.coalesce(F.get(windows, k + 1)["h"] == w["h"], F.lit(False))

        found = F.sort_array(F.transform(F.filter(windows, again), lambda w: w["i"]))
        # A window adds the words up to the next one, at most its own three.
        return _let(found, lambda at: F.aggregate(
            F.transform(at, lambda p, k: F.coalesce(F.least(F.get(at, k + 1) - p, F.lit(3)), F.lit(3))), F.lit(0), lambda a, n: a + n))

    windows = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 3, F.lit(0)).otherwise(_let(F.slice(windows, 1, F.size(words) - 2), among))


def _counts(text: Column) -> Column:
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, _BLANKS, "") != "")

    def of_words(w: Column) -> Column:
        return _let(lines, lambda line: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.translate(text, _BLANKS, "")).cast("long").alias("word_chars"),
            _count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
            (F.size(line) - F.size(F.array_distinct(line))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            _count_of(text, ascii_uppercase + punctuation).cast("long").alias("n_marks"),
            F.size(line).cast("long").alias("n_lines"),
        ))

    return _let(words, of_words)


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_lines"]


def with_text_counts(documents: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``documents`` with the counts that the quality rules judge; a null text counts as empty.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_dup_lines``, lines equal to an earlier one; ``n_repeat_words``, words in
    windows of three words that occur more than once; ``n_marks``, ASCII capitals
    and punctuation; ``n_lines``, lines with a word. Columns of these names are
    replaced.
    """
    kept = [documents[c] for c in documents.columns if c not in COUNTS]
    counts = _counts(F.coalesce(documents[text_col], F.lit("")))
    spare = "_counts"
    while spare in documents.columns:
        spare = f"_{spare}"
    rows = documents.select(*kept, counts.alias(spare))
    return rows.select(*[c for c in rows.columns if c != spare], *[F.col(spare)[c].alias(c) for c in COUNTS])


def fails_limits() -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _measures() -> list[Column]:
    """The measures in the order of ``LEAST_SPREAD``; shares of rare things count by their square roots."""
    words, characters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [F.log(characters / words), F.sqrt(F.col("n_symbols") / characters), F.col("n_marks") / characters,
            F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), F.col("n_repeat_words") / words]


_N = len(LEAST_SPREAD)
_X, _CENTRE = [f"x{i}" for i in range(_N)], [f"m{i}" for i in range(_N)]
_LOWER = [(i, j) for i in range(_N) for j in range(i + 1)]


def _sized(models: DataFrame) -> DataFrame:
    """A hint to broadcast ``models`` if they are few; otherwise Spark shuffles and splits hot populations."""
    return F.broadcast(models) if models.count() <= MOST_BROADCAST else models


def _distance() -> Column:
    """The squared distance of ``x`` from a model's centre; its ``w`` make the covariance the identity."""
    along = (" + ".join(f"w{i}{j} * (x{j} - m{j})" for j in range(i + 1)) for i in range(_N))
    return F.expr(" + ".join(f"power({a}, 2)" for a in along))


def _minus(first: str, products: list[str]) -> str:
    return f"({' - '.join([first, *products])})"


def _solved(moments: DataFrame) -> DataFrame:
    """Models from centres ``m`` and covariances ``c``: by Cholesky, the inverse root ``w`` and ``log_det``."""

    def less(i: int, j: int) -> str:
        return _minus(f"c{i}{j}", [f"l{i}{k} * l{j}{k}" for k in range(j)])

    for j in range(_N):
        moments = moments.selectExpr("*", *[f"{less(i, j)} / sqrt({less(j, j)}) AS l{i}{j}" for i in range(j, _N)])
    for below in range(_N):
        pairs = [(j + below, j) for j in range(_N - below)]
        rests = [_minus("0" if below else "1", [f"l{i}{k} * w{k}{j}" for k in range(j, i)]) for i, j in pairs]
        moments = moments.selectExpr("*", *[f"{rest} / l{i}{i} AS w{i}{j}" for rest, (i, j) in zip(rests, pairs)])
    log_det = "2 * (" + " + ".join(f"ln(l{i}{i})" for i in range(_N)) + ") AS log_det"
    return moments.selectExpr("population", "start", *_CENTRE, *[f"w{i}{j}" for i, j in _LOWER], log_det)


def _halves(counts: DataFrame, keys: list[str], share: float) -> DataFrame:
    """The first ``bin`` of each key that, with those before it, holds ``share`` of its rows."""
    group = Window.partitionBy(*keys)
    upto = F.sum("count").over(group.orderBy("bin"))
    return counts.withColumn("upto", upto).withColumn("all", F.sum("count").over(group)).where(F.col("upto") >= share * F.col("all")).groupBy(*keys).agg(F.min("bin").alias("bin"))


def _first_models(rows: DataFrame) -> DataFrame:
    """Two models of each population to start from: around the medians, and around the means."""
    spreads = list(LEAST_SPREAD.values())
    bins = [F.struct(F.lit(i).alias("measure"), F.floor(F.col(x) / (s / 8)).alias("bin")) for i, (x, s) in enumerate(zip(_X, spreads))]
    counts = rows.select("population", F.explode(F.array(*bins)).alias("at")).groupBy("population", "at.measure", "at.bin").count()
    counts = written(counts, "measure-counts")
    width = F.element_at(F.array(*[F.lit(s / 8) for s in spreads]), F.col("measure") + 1)
    keys = ["population", "measure"]
    middle = _halves(counts, keys, 0.5).withColumnRenamed("bin", "middle")
    low, high = (_halves(counts, keys, q).withColumnRenamed("bin", name) for q, name in ((0.25, "low"), (0.75, "high")))
    typical = middle.join(low, keys).join(high, keys).select("population", "measure", ((F.col("middle") + 0.5) * width).alias("m"), ((F.col("high") - F.col("low")) * width / 1.349).alias("s"))
    around = typical.groupBy("population").agg(
        *[F.max(F.when(F.col("measure") == i, F.col("m"))).alias(m) for i, m in enumerate(_CENTRE)],
        *[F.max(F.when(F.col("measure") == i, F.col("s") ** 2 + spreads[i] ** 2)).alias(f"c{i}{i}") for i in range(_N)],
    ).select("population", F.lit(0).alias("start"), *_CENTRE, *[F.col(f"c{i}{i}") if i == j else F.lit(0.0).alias(f"c{i}{j}") for i, j in _LOWER])
    around = written(_solved(around), "outlier-models")
    # Means are taken around the medians, which keeps the products small.
    whole = rows.join(_sized(around), "population").withColumn("start", F.lit(1))
    return around.unionByName(_solved(_moments(whole, 1.0)))


def _moments(rows: DataFrame, scale: float) -> DataFrame:
    """Centre and covariance, with the least spreads, of each population and start in ``rows``, which hold the old centre."""
    sums = [f"first(m{i}) AS m{i}" for i in range(_N)] + [f"avg(x{i} - m{i}) AS a{i}" for i in range(_N)]
    sums += [f"avg((x{i} - m{i}) * (x{j} - m{j})) AS p{i}{j}" for i, j in _LOWER]
    found = rows.groupBy("population", "start").agg(*map(F.expr, sums))
    least = [s * s for s in LEAST_SPREAD.values()]
    covariances = [f"(p{i}{j} - a{i} * a{j}) / {scale} + {least[i] if i == j else 0} AS c{i}{j}" for i, j in _LOWER]
    return found.selectExpr("population", "start", *[f"m{i} + a{i} AS m{i}" for i in range(_N)], *covariances)


def _populations(counted: DataFrame, lang_col: str, source_col: str, least: int) -> DataFrame:
    """``lang, source, population``: small ones of a language are one population, and so are small languages."""
    sizes = counted.groupBy(F.col(lang_col).alias("lang"), F.col(source_col).alias("source")).count()
    sizes = written(sizes, "population-sizes")
    small = sizes.where(F.col("count") < least)
    languages = small.groupBy("lang").agg(F.sum("count").alias("rest"))
    joined = sizes.join(_sized(languages).withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of")), "left")
    name = F.when(F.col("count") >= least, F.to_json(F.struct("lang", "source"))).when(F.col("rest") >= least, F.to_json(F.struct("lang"))).otherwise("rest")
    return joined.select("lang", "source", name.alias("population"))


def fit_populations(counted: DataFrame, *, lang_col: str = "lang", source_col: str = "source", least: int = 200, steps: int = 12) -> DataFrame:
    """The robust model of every language and source: a row for each pair, null ones included.

    ``counted`` are documents with text counts. Only those within the fixed
    limits take part. Sources with fewer than ``least`` of them are taken
    together by language, and languages with fewer are taken together. From both
    starts, each step keeps the half of a population nearest to its centre and
    moves centre and covariance there, which never raises the determinant, until
    it falls no more (at most ``steps`` times); the start with the smaller one wins.
    """
    measured = counted.where(~fails_limits())
    names = written(_populations(measured, lang_col, source_col, least), "populations")
    rows = measured.select(F.col(lang_col).alias("_lang"), F.col(source_col).alias("_source"), *[m.alias(x) for m, x in zip(_measures(), _X)])
    rows = rows.join(_sized(names), F.col("_lang").eqNullSafe(F.col("lang")) & F.col("_source").eqNullSafe(F.col("source"))).select("population", *_X)
    rows = written(rows, "text-measures")
    models = written(_first_models(rows), "outlier-models")
    few = models.count() <= MOST_BROADCAST
    for _ in range(steps):
        near = rows.join(F.broadcast(models) if few else models, "population").withColumn("bin", F.floor(32 * F.log(_distance() + 1e-6)))
        halves = _halves(near.groupBy("population", "start", "bin").count(), ["population", "start"], 0.5).withColumnRenamed("bin", "half")
        inner = near.join(F.broadcast(halves) if few else halves, ["population", "start"]).where(F.col("bin") <= F.col("half"))
        moved = written(_solved(_moments(inner, _HALF_VARIANCE)), "outlier-models")
        fall = models.select("population", "start", F.col("log_det").alias("before")).join(moved, ["population", "start"]).agg(F.max(F.col("before") - F.col("log_det"))).first()[0]
        models = moved
        if fall is None or fall < 0.01:
            break
    best = models.groupBy("population").agg(F.min_by(F.struct(*[F.col(c) for c in models.columns if c != "population"]), F.struct("log_det", "start")).alias("model"))
    return written(names.join(best, "population").select("lang", "source", "model"), "outlier-models")


def with_verdicts(counted: DataFrame, models: DataFrame, *, lang_col: str = "lang", source_col: str = "source", limit: float = 6.0) -> DataFrame:
    """``counted`` with ``base_failed``, ``distance`` (how far out a text lies) and ``kept``.

    A text is kept if it is within the fixed limits and at most ``limit`` from
    its population's centre. The distance is null for texts beyond the fixed
    limits. Columns of the added names are replaced; repeated rows stay.
    """
    added = ["base_failed", "distance", "kept"]
    kept = [c for c in counted.columns if c not in added]
    row, known = F.struct(*[counted[c] for c in kept]).alias("row"), _sized(models)
    joined = counted.select(row, F.col(lang_col).alias("row_lang"), F.col(source_col).alias("row_source"), fails_limits().alias("failed"), *[m.alias(x) for m, x in zip(_measures(), _X)])
    joined = joined.join(known, F.col("row_lang").eqNullSafe(F.col("lang")) & F.col("row_source").eqNullSafe(F.col("source")), "left")
    joined = joined.select("row", "failed", *_X, "model.*")
    distance = F.when(~F.col("failed"), F.sqrt(_distance()))
    return joined.select("row.*", F.col("failed").alias("base_failed"), distance.alias("distance"), F.coalesce(distance <= limit, F.lit(False)).alias("kept"))
