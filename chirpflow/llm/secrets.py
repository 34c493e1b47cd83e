"""Secrets in text: known key formats, plus strings that look random.

Known formats are found by pattern. Other long tokens are judged by two
character Markov models, one of random strings and one of ordinary
identifiers: a token is suspicious when its characters follow each other as in
random strings. Everything is built-in column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.arrays import bound, running

#: Kind, pattern, group whose length counts, least length of that group.
FORMATS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Long tokens that no key looks like: of one kind of characters only (numbers, DNA, dividers), and UUIDs.
PLAIN = r"^([a-z/_=-]+|[A-Z/_=-]+|[0-9+/_=-]+|[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12})$"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Ordinary identifiers of all kinds: names in code, paths, slugs, dates, numbers, assignments.
IDENTIFIERS = """
getElementById addEventListener XMLHttpRequest NullPointerException ArrayIndexOutOfBoundsException
AbstractBeanDefinitionReader SimpleDateFormat HttpServletResponse createReadStream parseJSONResponse
isUserLoggedIn onCreateOptionsMenu UIViewController NSMutableAttributedString toLowerCase base64EncodedString
utf8Decode sha256Hash Vector3D convertToInt32 IPv6Address HTML5Parser OAuth2Client MAX_BUFFER_SIZE
DEFAULT_TIMEOUT_SECONDS HTTP_STATUS_NOT_FOUND ENABLE_EXPERIMENTAL_FEATURES LC_ALL PYTHONPATH user_id created_at
test_read_empty_file __init__ __main__ read_csv_2 x86_64 linux-x86_64-gnu /etc/nginx/sites-available/default
/var/log/apache2/error /home/user/projects/readme /usr/share/doc/packages /usr/bin/env/python3
/opt/app/releases/2023/current src/main/java/com/example/service/impl node_modules/react-dom/dist/index
lib/python3/dist-packages/requests /api/v1/users/42/orders /api/v2/items/1001
/blog/2021/11/05/what-we-learned-this-year /news/2019/06/17/local-elections-results /wiki/History_of_Europe
/category/health-and-fitness/page/12 /images/2020/08/header-1024x768 /products/12345/reviews
top-10-places-to-visit-in-2022 how-to-write-a-cover-letter best-laptops-under-500-dollars
frequently-asked-questions state-of-the-art up-to-date covers-1990-to-2005 windows-10-update-guide
ubuntu-20-04-lts-release-notes version-1-2-3-beta-4 en-US utf-8 iso-8859-1 gpt-4 mp3-player 2024-01-31
2023-12-25 2019-07-04 2015-10-21 2008-09-15 1999-12-31 2022-02-28T23 20210615 20180930 2020/03/11 2016/11/08
31/12/2019 01/01/2000 15-08-1947 1914-1918 1939-1945 2001-2010 2025-06-30_18-45-00 555-0123-4567 1-800-555-0199
978-3-16-148410-0 0000-0002-1825-0097 1000000 1234567890 0123456789 1500 250 3600 86400 id=42 page=2 lang=en
sort=asc width=640 height=480 class=main x=1 a==b i+=1 c++ n+1 x/y and/or w/o +/- SQL_MODE SPARK_HOME JAVA_OPTS
KAFKA_BROKER_URL README LICENSE CHANGELOG GITHUB_WORKSPACE AWS_DEFAULT_REGION convertToUtf8 readUInt16BE
writeInt32LE toISOString stringToArray encodeURIComponent md5sum getX509Certificate iPhone12
galaxy-s21-ultra-case playstation-5-console ps4-pro mp4-to-mp3-converter 4k-tv-55-inch AbstractFactoryProxy
SingletonBeanProvider requestAnimationFrame setTimeoutHandler KeyboardInterruptError WindowAdapterFactoryImpl
/forum/topic/7/15/203 /showthread/118/2290 org/junit/jupiter/api/Test com/fasterxml/jackson/core
partitionByRange shuffleReadMetrics DataFrameWriterOptions ResponseEntityExceptionHandler customerAccountNumber
InvoiceLineItemQuantity
"""
#: Drawn lines and runs of one character.
DIVIDERS = " ".join([c * 40 for c in "=-_+/0xX"] + ["=-" * 10, "+-" * 10, "+----------+----------+"])
NO_SPANS = "array<struct<start:int,kind_no:int,end:int>>"


@dataclass
class MarkovModel:
    """``ratios`` holds ln P(next | character) of random strings minus that of identifiers, for each pair."""

    ratios: list[float]

    def score(self, token: Column) -> Column:
        """Mean log-likelihood ratio per step; above zero, the token is likelier random."""
        places = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))
        table = F.lit(self.ratios)
        steps = F.zip_with(
            F.slice(places, F.lit(1), F.size(places) - 1),
            F.slice(places, F.lit(2), F.size(places) - 1),
            lambda a, b: F.element_at(table, ((a - 1) * len(ALPHABET) + b).cast("int")),
        )
        return F.aggregate(steps, F.lit(0.0), lambda total, x: total + x) / F.size(steps)


def fit_markov(samples: DataFrame) -> MarkovModel:
    """Learn from (token, is_random) rows; characters outside the alphabet break a token.

    Only one count per pair of characters and label reaches the driver. Without
    rows every ratio is zero and nothing looks random.
    """
    pairs = samples.select(
        "is_random", F.explode(F.regexp_extract_all("token", F.lit(r"(?=([A-Za-z0-9+/_=-]{2}))"), 1)).alias("pair")
    )
    counts = {(r["is_random"], r["pair"]): r["count"] for r in pairs.groupBy("is_random", "pair").count().collect()}
    totals = {
        (kind, a): sum(counts.get((kind, a + b), 0) for b in ALPHABET) for kind in (True, False) for a in ALPHABET
    }

    def chance(kind: bool, a: str, b: str) -> float:
        return (counts.get((kind, a + b), 0) + 0.5) / (totals[kind, a] + 0.5 * len(ALPHABET))

    return MarkovModel([log(chance(True, a, b) / chance(False, a, b)) for a in ALPHABET for b in ALPHABET])


def labelled_tokens(docs: DataFrame, documents: int = 1000) -> DataFrame:
    """(token, is_random) samples for ``fit_markov``.

    Ordinary tokens are those of at most ``documents`` documents, without long
    ones and assigned passwords, and the documents' words joined as in code,
    paths and slugs. ``IDENTIFIERS`` and ``DIVIDERS`` count once per document,
    so they weigh the same in small and large samples. Random strings are digests
    of the same documents' ids in the encodings that keys use: hex, base64
    without padding, capitals with digits.
    """
    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    chosen = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    plain = F.regexp_replace(F.regexp_replace("text", FORMATS[0][1], " "), CANDIDATE, " ")
    words = F.regexp_replace(plain, r"[^A-Za-z]+", " ")
    snake = F.translate(words, " ", "_")
    listed = F.lit(f"{IDENTIFIERS} {IDENTIFIERS.upper()} {DIVIDERS}")
    camel = F.replace(F.initcap(words), F.lit(" "), F.lit(""))
    slug, path = F.translate(words, " ", "-"), F.translate(words, " ", "/")
    ordinary = F.array(plain, snake, F.upper(snake), slug, path, camel, listed)
    digest = F.sha2(F.col("doc_id").cast("string"), 512)
    encoded = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
    random = F.array(digest, encoded, F.translate(encoded, "+/", "-_"), F.upper(F.regexp_replace(encoded, "[+/]", "")))
    return chosen.select(F.explode(ordinary).alias("token"), F.lit(False).alias("is_random")).union(
        chosen.select(F.explode(random), F.lit(True))
    )


def _located(text: Column, pattern: str, kind_no: int, accepted: Column) -> Column:
    """Spans of the leftmost matches that are ``accepted`` (one boolean each), as (start, kind_no, end) in code points.

    Offsets add up from the lengths of the matches and of the text between them.
    """
    lengths = F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)

    def spans(lengths: Column) -> Column:
        steps = F.zip_with(lengths, F.slice(gaps, F.lit(1), F.size(lengths)), lambda found, gap: found + gap)
        ends = running(steps, lambda a, b: a + b)
        placed = F.zip_with(
            ends,
            lengths,
            lambda end, long: F.struct((end - long).alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end")),
        )
        return F.array_compact(F.zip_with(placed, accepted, lambda span, good: F.when(good, span)))

    return F.when(text.rlike(pattern), bound(lengths, spans)).otherwise(F.array().cast(NO_SPANS))


def _merged(known: Column, random: Column) -> Column:
    """All known spans and the random ones that touch none of them, in order."""
    is_known = lambda span: span["kind_no"] < len(FORMATS)

    def apart(spans: Column) -> Column:
        ends = F.transform(spans, lambda s: F.when(is_known(s), s["end"]).otherwise(0))
        starts = F.transform(F.reverse(spans), lambda s: F.when(is_known(s), s["start"]).otherwise(2**31 - 1))
        before, after = running(ends, F.greatest), F.reverse(running(starts, F.least))
        room = F.zip_with(before, after, lambda a, b: F.struct(a.alias("after"), b.alias("before")))
        free = lambda s, r: is_known(s) | ((r["after"] <= s["start"]) & (s["end"] <= r["before"]))
        return F.array_compact(F.zip_with(spans, room, lambda s, r: F.when(free(s, r), s)))

    both = bound(F.array_sort(F.concat(known, random)), apart)
    return F.when(F.size(random) > 0, both).otherwise(F.array_sort(known))


def find_secrets(docs: DataFrame, model: MarkovModel, least_score: float = 0.25) -> DataFrame:
    """Add ``secrets``: spans (start, kind_no, end) ordered by start, then kind.

    Offsets count code points from 0, the end is exclusive. Kinds are those of
    ``FORMATS``, then random-looking tokens that no known format touches. A null
    or empty text has no spans; all rows and other columns stay. Time grows with
    the length of a text, also if it holds nothing but secrets.
    """
    text = F.coalesce("text", F.lit(""))
    known = []
    for kind_no, (_, pattern, group, least) in enumerate(FORMATS):
        lengths = F.transform(F.regexp_extract_all(text, F.lit(pattern), group), F.length)
        enough = F.zip_with(lengths, F.array_repeat(F.lit(least), F.size(lengths)), lambda long, least: long >= least)
        known.append(_located(text, pattern, kind_no, enough))
    scored = F.transform(F.regexp_extract_all(text, F.lit(CANDIDATE), 0), lambda t: ~t.rlike(PLAIN) & (model.score(t) >= least_score))
    found = F.struct(F.concat(*known).alias("known"), _located(text, CANDIDATE, len(FORMATS), scored).alias("random"))
    return docs.withColumn("secrets", bound(found, lambda f: _merged(f["known"], f["random"])))


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every span replaced; spans must be ordered by start. Overlapping spans become one mask."""
    wide = "UTF-32"  # four bytes for each character, so a part is found without counting from the start

    def masked(spans: Column) -> Column:
        covered = F.concat(F.array(F.lit(0)), running(F.transform(spans, lambda s: s["end"]), F.greatest))
        starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
        gaps = F.zip_with(covered, starts, lambda a, b: F.struct(a.alias("start"), b.alias("end")))

        def pieces(letters: Column) -> Column:
            kept = lambda g: F.decode(F.substring(letters, g["start"] * 4 + 1, (g["end"] - g["start"]) * 4), wide)
            first = lambda g, i: F.when(i == 0, kept(g)).otherwise(F.concat(F.lit(mask), kept(g)))
            return F.transform(gaps, lambda g, i: F.when((g["end"] >= g["start"]) | (i == 0), first(g, i)).otherwise(""))

        return F.array_join(bound(F.encode(text, wide), pieces), "")

    return F.when(F.size(spans) > 0, bound(spans, masked)).otherwise(text)


def _joined(spans: Column) -> Column:
    names = F.array(*(F.lit(k) for k in [f[0] for f in FORMATS] + [RANDOM]))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind_no"]), s["start"], s["end"])), ","
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per known format, and where all of them are."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, fit_markov(labelled_tokens(docs))).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s["kind_no"] < len(FORMATS))
    kinds = F.transform("secrets", lambda s: s["kind_no"])
    counts = [
        (F.size("secrets") - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}")
        for n, (kind, *_) in enumerate(FORMATS)
    ]
    return found.select(
        "doc_id", *counts, F.sha2(_joined(known), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans")
    )
