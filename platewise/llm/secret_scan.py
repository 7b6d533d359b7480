"""Secret scanning that classifies candidates by their ownership across the corpus.

Regex patterns find candidates, then distinct repositories and owners are counted per candidate
hash. A string shared by many owners is assumed to be copied from documentation, while a
random-looking string with one or two owners is probably live. Plaintext secrets never leave the
task that finds them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from platewise.llm.bloom import bloom_join
from platewise.llm.documents import deduplicate_by_doc_id, let, text_or_empty
from platewise.llm.staging import stage_table
from platewise.operators.sizing import use_all_cores
from platewise.operators.skew import lookup_join


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of secret.

    Capture group ``group`` holds the secret and must extend to the end of the match. Matches from
    a ``base`` detector are always reported; other matches are reported only if they are live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    base: bool = False


# Detector order breaks ties between spans with the same start offset.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
        base=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}", base=True),
    Detector("hex", r"[0-9a-f]{16,}", base=True),
    Detector("vendor", r"(?:gh[opsu]_|glpat-|xox[abp]-|sk_live_|AIza)[\w-]{16,}"),
    Detector("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    Detector("url_password", r"://[^\s:/@]++:([^\s/@]{8,}+)(?=@)", group=1),
    Detector("opaque", r"[A-Za-z0-9+/_-]{32,}={0,2}"),
)

_PLACEHOLDER = "(?i)example|sample|changeme|placeholder|dummy|your[_-]|xxxx"
_MIN_DISTINCT_CHARACTERS = 7


@dataclass(frozen=True)
class OwnershipConfig:
    """Ownership columns and thresholds for distinguishing real credentials from examples.

    A candidate is an example if it has more than ``max_owners`` owners, or if it has multiple
    owners and appears in more than ``max_repositories`` repositories. Candidates with a single
    owner have no repository limit.
    """

    owner: str = "source"
    repository: str = "doc_id"
    max_owners: int = 2
    max_repositories: int = 10


def find_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return one row per secret span, with ``doc_id``, ``kind``, ``start``, ``end`` and ``base``.

    Each row also has ``secret_sha256``, corpus-wide ``n_repositories`` and ``n_owners``, and a
    ``verdict``: ``example`` if widely copied, else ``live`` if it looks random, else
    ``placeholder``. Offsets are in code points. The span covers only the secret; the full match,
    including the name it is assigned to, begins at ``match_start``. Matches are leftmost and
    non-overlapping within a kind. Non-base matches contained in another span are dropped.

    Null or empty text yields no spans. Null owners count as a single owner, and null repositories
    as a single repository. Rows with a null ``doc_id`` are dropped, duplicate IDs count once, and
    other columns are ignored.
    """
    return _find_secrets(deduplicate_by_doc_id(docs), ownership)


def find_secrets_by_document(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return every ``doc_id`` with its ``find_secrets`` spans, sorted by start, then detector."""
    docs = deduplicate_by_doc_id(docs)
    rank = array_position(lit([detector.kind for detector in DETECTORS]), col("kind"))
    detail_columns = "end", "kind", "base", "verdict", "match_start"
    span = struct("start", rank.alias("detector"), *detail_columns)
    spans = _find_secrets(docs, ownership).select("doc_id", span.alias("span"))
    all_docs = docs.select("doc_id").unionByName(spans, allowMissingColumns=True)
    return all_docs.groupBy("doc_id").agg(
        sort_array(collect_list("span")).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each live secret with ``marker``, preserving all input columns.

    Overlapping or adjacent spans share one marker. Examples, placeholders and null text are left
    unchanged. Null and duplicate IDs are handled as in ``find_secrets``.
    """
    docs = deduplicate_by_doc_id(docs)
    live_secrets = _find_secrets(docs, ownership).filter(col("verdict") == "live")
    bounds = (
        sort_array(collect_list(bound)).alias(f"{bound}s") for bound in ("start", "end")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    rows = bloom_join(rows, live_secrets.groupBy("doc_id").agg(*bounds), "left")

    def redact(characters: Column) -> Column:
        # With starts and ends sorted separately, the text to keep runs from each end to the next
        # start.
        gaps = arrays_zip(
            array_prepend("ends", 0).cast("array<int>").alias("start"),
            array_append("starts", size(characters)).cast("array<int>").alias("end"),
        )

        def extract_gap_text(gap: Column, index: Column) -> Column:
            length = gap["end"] - gap["start"]
            is_first_or_last = index.isin(0, size("starts"))
            gap_text = array_join(F.slice(characters, gap["start"] + 1, length), "")
            return when(is_first_or_last | (length > 0), gap_text)

        return array_join(transform(gaps, extract_gap_text), marker)

    redacted_text = when(col("starts").isNotNull(), let(split("row.text", ""), redact))
    row = col("row").withField("text", redacted_text.otherwise(col("row.text")))
    return rows.select(row.alias("row")).select("row.*")


def _find_secrets(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    candidates = stage_table(_find_candidates(docs, ownership))
    counts = (
        candidates.select("secret_sha256", "owner", "repository")
        .distinct()
        .groupBy("secret_sha256", "owner")
        .count()
        .groupBy("secret_sha256")
        .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
    )
    is_example = (col("n_owners") > ownership.max_owners) | (
        (col("n_owners") > 1) & (col("n_repositories") > ownership.max_repositories)
    )
    verdict = (
        when(is_example, "example")
        .when(col("looks_random"), "live")
        .otherwise("placeholder")
    )
    return (
        lookup_join(candidates, counts, ["secret_sha256"])
        .withColumn("verdict", verdict)
        .filter(col("base") | (col("verdict") == "live"))
        .select(
            "doc_id",
            "kind",
            "start",
            "end",
            "base",
            *counts.columns,
            "verdict",
            "match_start",
        )
    )


def _find_candidates(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    texts = docs.select(
        "doc_id", ownership.owner, ownership.repository, text_or_empty()
    )
    texts = use_all_cores(texts.toDF("doc_id", "owner", "repository", "text"))
    match_array = concat(
        *(_extract_matches(col("text"), i) for i in range(len(DETECTORS)))
    )
    matches = texts.select("doc_id", "owner", "repository", inline(match_array))

    # A match's end offset is the cumulative sum of the gap and match lengths (``stretch``).
    end = F.sum("stretch").over(Window.partitionBy("doc_id", "kind").orderBy("number"))
    doc_window = Window.partitionBy("doc_id").orderBy("start", "detector")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.repartition("doc_id")
        .withColumn("end", end)
        .filter("long_enough")
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("match_length"))
        .withColumn("reached", coalesce(max_previous_end, lit(0)))
        .filter(col("base") | (col("reached") < col("end")))
        .drop(
            "detector",
            "number",
            "stretch",
            "length",
            "match_length",
            "long_enough",
            "reached",
        )
    )


def _extract_matches(text: Column, detector_index: int) -> Column:
    """Return a detector's matches in order.

    ``stretch`` is the distance from the end of the previous match to the end of the current one.
    """
    detector = DETECTORS[detector_index]
    pattern = lit(detector.pattern)

    def build_match_struct(match: Column, index: Column) -> Column:
        secret = match["secret"]
        return struct(
            lit(detector.kind).alias("kind"),
            lit(detector_index).alias("detector"),
            lit(detector.base).alias("base"),
            index.alias("number"),
            (F.length(match["gap"]) + F.length(match["whole"])).alias("stretch"),
            F.length(secret).alias("length"),
            F.length(match["whole"]).alias("match_length"),
            (F.length(secret) >= detector.min_length).alias("long_enough"),
            sha2(secret, 256).alias("secret_sha256"),
            _looks_random(secret).alias("looks_random"),
        )

    def annotate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        zipped = arrays_zip(
            gaps, matches, regexp_extract_all(text, pattern, detector.group)
        )
        zipped = zipped.cast(
            "array<struct<gap: string, whole: string, secret: string>>"
        )
        return when(size(matches) > 0, transform(zipped, build_match_struct)).otherwise(
            array()
        )

    return let(regexp_extract_all(text, pattern, 0), annotate_matches)


def _looks_random(secret: Column) -> Column:
    has_varied_chars = (
        size(array_distinct(split(secret, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return (
        secret.rlike("[0-9]")
        & secret.rlike("[A-Za-z]")
        & ~secret.rlike(_PLACEHOLDER)
        & has_varied_chars
    )
