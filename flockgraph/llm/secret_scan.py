"""Secrets in versioned texts, found through an incremental ledger.

A version is a path with a text.  The ledger addresses each text by its SHA-256
and remembers which rule versions have scanned it, and which paths have held it.
An increment scans only texts and rule versions that have not met before;
findings are stored by text and joined back to every path that ever held it.
Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """A pattern (Java syntax) whose group ``group`` must have ``least`` characters.

    Raise ``version`` when the pattern changes: stored texts are then scanned anew.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


#: Assigned passwords and keys, cloud access keys, and long hexadecimal strings.
RULES = (
    SecretRule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                         r"([A-Za-z0-9+/_.=-]+)", group=1, least=8),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=16),
    SecretRule("hex", r"[0-9a-f]{32,}", least=32),
)

_SPANS = "array<struct<start:bigint,end:bigint,first_byte:bigint,end_byte:bigint,kind:string,version:int>>"
_SECRETS = "array<struct<start:bigint,rank:bigint,end:bigint,kind:string,first_byte:bigint,end_byte:bigint>>"
#: Numbers added up between two copies of a growing array.
_RUN = 1024


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """The running totals of an ``array<bigint>`` from 0 on, by an associative ``add``.

    Works through the array in blocks, as appending to one long array copies it each time.
    """
    def block_totals(start: Column, block: Column) -> Column:
        def step(done: Column, x: Column) -> Column:
            total = add(done["last"], x)
            return F.struct(total.alias("last"), F.concat(done["totals"], F.array(total)).alias("totals"))
        return F.aggregate(block, F.struct(start.alias("last"), F.array().cast("array<bigint>").alias("totals")), step)

    def next_block(done: Column, block: Column) -> Column:
        start = F.coalesce(F.get(done, F.size(done) - 1)["last"], F.lit(0).cast("bigint"))
        return F.concat(done, F.array(block_totals(start, block)))

    def totals(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_RUN))
        blocks = F.aggregate(starts, F.array().cast("array<struct<last:bigint,totals:array<bigint>>>"),
                             lambda done, at: next_block(done, F.slice(values, at, _RUN)))
        return F.flatten(F.transform(blocks, lambda b: b["totals"]))

    return bind(values, totals)


def blob_address(text: Column) -> Column:
    """The address of a text's content; a null text is the empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def matches(text: Column, rule: SecretRule) -> Column:
    """The spans that a rule finds, in code points, end exclusive.

    Matches are leftmost and do not overlap; those with a short group are dropped.
    Spans also say where they begin and end in the text's UTF-8 bytes.
    """
    pattern, none = F.lit(rule.pattern), F.array().cast(_SPANS)
    found = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"))

    def ends(found: Column, length: Callable[[Column], Column]) -> Column:
        """Where matches end, from the lengths of the texts between and in them."""
        return running(F.transform(found, lambda m: (
            length(m["before"]) + F.coalesce(length(m["whole"]), F.lit(0))).cast("bigint")), lambda a, b: a + b)

    def spans(found: Column) -> Column:
        placed = F.arrays_zip(found.alias("match"), ends(found, F.char_length).alias("end"),
                              ends(found, F.octet_length).alias("end_byte"))
        kept = F.filter(placed, lambda m: F.char_length(m["match"]["part"]) >= rule.least)
        return F.transform(kept, lambda m: F.struct(
            (m["end"] - F.char_length(m["match"]["whole"])).alias("start"), m["end"].alias("end"),
            (m["end_byte"] - F.octet_length(m["match"]["whole"])).alias("first_byte"), m["end_byte"].alias("end_byte"),
            F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"))).cast(_SPANS)

    return F.when(text.rlike(rule.pattern), bind(found, spans)).otherwise(none)


@dataclass(frozen=True)
class SecretLedger:
    """A ledger in a folder on shared storage; the folder need not exist yet."""

    spark: SparkSession
    folder: str

    def scans(self) -> DataFrame:
        """``blob, rules, spans``: which rule versions have scanned a text, and what they found."""
        return self._stored("scans", f"blob binary, rules array<string>, spans {_SPANS}")

    def versions(self) -> DataFrame:
        """``path, blob``: the texts that each path has held."""
        return self._stored("versions", "path string, blob binary").distinct()

    def _stored(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def scan(self, versions: DataFrame, rules: tuple[SecretRule, ...] = RULES, path: str | None = None) -> None:
        """Scans the texts and rule versions that the ledger has not met.

        Reads the column ``text``, and notes which text stands at each value of the
        column ``path``, if one is named.  Copies are merged within each task before the
        shuffle, so a text is scanned once and its copies never gather.
        """
        if path is not None:
            held = versions.select(F.col(path).cast("string").alias("path"), blob_address(F.col("text")).alias("blob"))
            held.write.mode("append").parquet(f"{self.folder}/versions")
        blobs = (versions.select(blob_address(F.col("text")).alias("blob"),
                                 F.coalesce("text", F.lit("")).alias("text"))
                 .groupBy("blob").agg(F.first("text").alias("text")))
        known = self.scans().groupBy("blob").agg(
            F.array_distinct(F.flatten(F.collect_list("rules"))).alias("known"))
        tag = {rule: F.lit(f"{rule.kind}:{rule.version}") for rule in rules}
        is_new = {rule: ~F.array_contains("known", tag[rule]) for rule in rules}
        due = (blobs.join(known, "blob", "left")
               .withColumn("known", F.coalesce("known", F.array().cast("array<string>")))
               .withColumn("rules", F.array_except(F.array(*tag.values()), "known"))
               .where(F.size("rules") > 0))
        due.select("blob", "rules", F.concat(*[
            F.when(is_new[rule], matches(F.col("text"), rule)).otherwise(F.array().cast(_SPANS))
            for rule in rules]).alias("spans")).write.mode("append").parquet(f"{self.folder}/scans")

    def findings(self, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
        """``blob, spans`` of the texts with findings by these rules at their versions.

        Spans are ordered by start, then by the order of ``rules``.
        """
        order = F.array(*[F.lit(f"{rule.kind}:{rule.version}") for rule in rules])
        ranked = F.transform("spans", lambda s: F.struct(
            s["start"], F.array_position(order, F.concat_ws(":", s["kind"], s["version"])).alias("rank"),
            s["end"], s["kind"], s["first_byte"], s["end_byte"]))
        return (self.scans().where(F.size("spans") > 0)
                .select("blob", F.filter(ranked, lambda s: s["rank"] > 0).alias("spans"))
                .groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))
                .where(F.size("spans") > 0))

    def exposures(self, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
        """``path, blob, spans``: findings for every path that ever held such a text, replaced ones included."""
        return self.versions().join(self.findings(rules), "blob").select("path", "blob", "spans")


def find_secrets(docs: DataFrame, ledger: SecretLedger,
                 rules: tuple[SecretRule, ...] = RULES, path: str | None = None) -> DataFrame:
    """``docs`` with ``secrets``, an array of spans by start (empty if none).

    A span has ``start``, ``end`` and ``kind``, besides its place in the order of the
    rules (``rank``) and in the text's bytes.  Scans what is new first, and notes the
    ``path`` of each text if one is named.  A column of that name is replaced; all others and
    repeated rows stay.
    """
    ledger.scan(docs, rules, path)
    found = ledger.findings(rules).select(F.col("blob").alias("_found"), F.col("spans").alias("_spans"))
    joined = docs.drop("secrets").withColumn("_blob", blob_address(F.col("text"))).join(
        found, F.col("_blob") == F.col("_found"), "left")
    return joined.withColumn("secrets", F.coalesce("_spans", F.array().cast(_SECRETS))).drop("_blob", "_found", "_spans")


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mark``; overlapping ones by a single mark."""
    def parts(data: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            return F.substring(data, (start + 1).cast("int"), (end - start).cast("int")).cast("string")

        done = running(F.transform(secrets, lambda s: s["end_byte"]), F.greatest)
        before = F.concat(F.array(F.lit(0).cast("bigint")), done)
        return F.transform(F.arrays_zip(secrets.alias("secret"), before.alias("at")), lambda s: F.when(
            s["secret"].isNull(), cut(s["at"], F.octet_length(data)))  # what follows the last one
            .when(s["secret"]["first_byte"] >= s["at"], F.concat(cut(s["at"], s["secret"]["first_byte"]), F.lit(mark)))
            .otherwise(""))

    # cutting bytes takes no counting from the start of the text
    return F.when(F.size(secrets) == 0, text).otherwise(F.array_join(bind(text.cast("binary"), parts), ""))
