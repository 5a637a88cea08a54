"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

Everything runs as DataFrame functions and Spark's own tree learner. A candidate is a long run of
key-like characters, or whatever is assigned to a secret's name. The forest sees its length, how often it changes between kinds
of characters, how much of it dictionary words cover, the path of its document and the words
around it.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_refinery.llm.batches import staged
from corpus_refinery.session import new_run_dir

MASK = "[SECRET]"
MAX_LABELLED = 20_000
CONTEXT = 80
# Characters after which a text is cut at the next white space. At least CONTEXT.
BLOCK = 4096

# Words that mark the text before a secret.
NAMES = "token|secret|password|passwd|pwd|credential|api[_-]?key|access[_-]?key|private[_-]?key|auth"
# A secret's name and a sign of assignment; bounded, as a lookbehind has to be.
ASSIGNMENT = rf"(?i:{NAMES})[\"']?\s{{0,20}}(?:[=:]|:=|=>|==)\s{{0,20}}"
# Assigned values end at their own quote or at white space. The short lookbehinds save the long one at most places.
ASSIGNED = "|".join(
    [
        *[rf"(?<={q})(?<={ASSIGNMENT}{q})[^\s{q}]+" for q in "\"'`"],
        rf"(?<=[=:>]\s{{0,20}})(?<={ASSIGNMENT})(?![\"'`]|[=:>]+(?:\s|$))\S+",
    ]
)
CANDIDATE = rf"(?<=[=:>\s\"'`])(?:{ASSIGNED})|[A-Za-z0-9+/_.@-]{{12,}}={{0,2}}"
# Words, also joined by signs or capitals.
WORDS = "^(?:[A-Z]?[a-z]{2,}+[^A-Za-z0-9]*+)++$"
# Common words of names, samples and addresses, which random keys do not contain.
DICTIONARY = (
    "about account address admin alpha archive article author backup beta build button category center "
    "change chapter client color column comment common company config contact content control copy country "
    "custom data default delete demo design detail device document domain download dummy editor email error "
    "event example export field file filter folder footer form format forum function gallery global group "
    "guide header help history home host image import index info install item label language layout library "
    "license link list local login mail main manager master media member message mobile model module name "
    "news note number object office online option order page panel part photo picture placeholder plugin post "
    "preview price print private process product profile program project public query question random read "
    "record release report request research resource response result review sample save screen script search "
    "section select server service session setting share simple site source start state static status store "
    "string style submit summary support system table template test text theme time title tool topic type "
    "update upload user value version video view web window word work your"
).split()
FEATURES = ("length", "changes", "digits", "coverage", "sample_path", "named", "assigned", "quoted", "word_before", "word_after")


def _text_blocks(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by its blocks, so that work on long texts grows with their length only.

    Candidates hold no white space, so none is cut. Each block keeps CONTEXT characters of its
    neighbours: ``lead`` of them come first, ``body`` is the length of its own part, and ``offset``
    counts the characters of the text before that part.
    """
    text = F.col("text")
    cut = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{BLOCK}}}\S*"), F.lit(0))
    cut = rows.withColumn("blocks", F.when(F.length(text) <= BLOCK, F.array(text)).otherwise(cut)).drop("text")
    offsets = F.aggregate(
        "blocks",
        F.struct(F.lit(0).alias("next"), F.array().cast("array<int>").alias("all")),
        lambda done, x: F.struct((done["next"] + F.length(x)).alias("next"), F.concat(done["all"], F.array(done["next"])).alias("all")),
        lambda done: done["all"],
    )

    def with_neighbours(block: Column, i: Column) -> Column:
        before = F.coalesce(F.right(F.get("blocks", i - 1), F.lit(CONTEXT)), F.lit(""))
        after = F.coalesce(F.left(F.get("blocks", i + 1), F.lit(CONTEXT)), F.lit(""))
        return F.struct(F.concat(before, block, after).alias("text"), F.length(before).alias("lead"), F.length(block).alias("body"))

    placed = F.zip_with(F.transform("blocks", with_neighbours), offsets, lambda x, n: F.struct(x["text"].alias("text"), x["lead"].alias("lead"), x["body"].alias("body"), n.alias("offset")))
    return cut.select("doc_id", "path", F.explode_outer(placed).alias("x")).select("doc_id", "path", "x.*")


def find_candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """Every occurrence of a candidate with its surroundings, one row each.

    Columns: doc_id, path, value, start (1-based place in the text), before, after.
    """
    pattern = F.lit(CANDIDATE)
    rows = _text_blocks(docs.select(F.col(doc_id).alias("doc_id"), F.col(path).cast("string").alias("path"), F.col(text).alias("text")))
    # The pieces between candidates tell where each one starts.
    parts = rows.withColumns({"values": F.regexp_extract_all("text", pattern, F.lit(0)), "gaps": F.split("text", CANDIDATE, -1)})
    lengths = F.zip_with("values", F.slice("gaps", 1, F.size("values")), lambda v, gap: F.struct(F.length(gap).alias("gap"), F.length(v).alias("value")))
    starts = F.aggregate(
        lengths,
        F.struct(F.lit(1).alias("next"), F.array().cast("array<int>").alias("starts")),
        lambda done, x: F.struct((done["next"] + x["gap"] + x["value"]).alias("next"), F.concat(done["starts"], F.array(done["next"] + x["gap"])).alias("starts")),
        lambda done: done["starts"],
    )
    around = F.zip_with(
        "values",
        starts,
        lambda v, start: F.struct(
            v.alias("value"),
            start.alias("start"),
            F.substring(F.col("text"), F.greatest(start - CONTEXT, F.lit(1)), F.least(start - 1, F.lit(CONTEXT))).alias("before"),
            F.substring(F.col("text"), start + F.length(v), F.lit(CONTEXT)).alias("after"),
        ),
    )
    # A plain explode adds a filter in front that works all of this out a second time.
    found = parts.select("doc_id", "path", "lead", "body", "offset", F.explode_outer(around).alias("x")).where("x.start > lead AND x.start <= lead + body")
    start = (F.col("x.start") - F.col("lead") + F.col("offset")).alias("start")
    return found.select("doc_id", "path", "x.value", start, "x.before", "x.after")


def with_features(candidates: DataFrame) -> DataFrame:
    """Add the forest's inputs, all numbers."""
    value, before, after = F.col("value"), F.col("before"), F.col("after")
    n = F.length(value)
    changes = F.regexp_count(value, F.lit(r"(?<=[0-9])(?=[^0-9])|(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[^A-Za-z0-9])(?=[A-Za-z0-9])"))
    share = lambda removed: F.lit(1.0) - F.length(F.regexp_replace(value, removed, "")) / n
    word = lambda side, pattern: F.lower(F.regexp_extract(side, pattern, 1))
    slot = lambda x: F.pmod(F.xxhash64(x), F.lit(64)).cast("double")
    return candidates.withColumns(
        {
            "length": n.cast("double"),
            "changes": changes / n,
            "digits": share("[0-9]"),
            "coverage": share("(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))),
            "sample_path": F.coalesce(F.col("path").rlike("(?i)test|example|sample|fixture|doc").cast("double"), F.lit(0.0)),
            "named": before.rlike(rf"(?i)({NAMES})\W{{0,8}}$").cast("double"),
            "assigned": before.rlike(r"[=:]\s*[\"'`]?$").cast("double"),
            "quoted": (before.rlike("[\"'`]$") & after.rlike("^[\"'`]")).cast("double"),
            "word_before": slot(word(before, r"(\w+)\W*$")),
            "word_after": slot(word(after, r"^\W*(\w+)")),
        }
    )


def rule_labels(candidates: DataFrame) -> Column:
    """Label the clear cases: 1 for values assigned to a secret's name, 0 for known harmless forms.

    Harmless are mail addresses, host and file names, plain numbers, dates and words that are not
    assigned, and a bare word after a colon, as in running text. Others get NULL.
    """
    value, before = F.col("value"), F.col("before")
    assigned = before.rlike(rf"{ASSIGNMENT}[\"'`]?$")
    harmless = value.rlike(r"@|^[0-9+/_.=-]+$|^[a-z0-9-]+(\.[a-z0-9-]+)+$|^[A-Za-z]+[0-9]{1,4}$") | value.rlike(WORDS)
    prose = before.rlike(r":\s+$") & value.rlike(r"^[A-Za-z]?[a-z]*[.,;:!?)]*$")
    return F.when(F.when(assigned, prose).otherwise(harmless), 0).when(assigned & value.rlike("[A-Za-z]"), 1)


def train_forest(labelled: DataFrame, max_labelled: int = MAX_LABELLED, trees: int = 20, depth: int = 6):
    """Fit the forest on at most ``max_labelled`` labelled findings, half of each label, chosen by hash.

    ``labelled`` has the columns of ``find_candidates`` and ``label`` (0 or 1; others are left out).
    Returns None unless both labels occur.
    """
    usable = labelled.where(F.col("label").isin(0, 1)).select("path", "value", "before", "after", F.col("label").cast("double").alias("label"))
    order = (F.xxhash64("path", "value", "before", "after"), "value", "before", "after", "label")
    halves = [usable.where(F.col("label") == x).orderBy(*order).limit(max_labelled // 2) for x in (0, 1)]
    chosen = staged(with_features(halves[0].unionAll(halves[1])), "labelled-findings")
    if chosen.select("label").distinct().count() < 2:
        return None
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(chosen)
    fitted = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5, featuresCol="features", labelCol="label").fit(rows)
    # A fitted model holds its training session, which cannot always be sent to tasks; a stored one does not.
    path = new_run_dir(labelled.sparkSession, "secret-forest")
    fitted.write().save(path)
    return RandomForestClassificationModel.load(path)


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """All candidates with the forest's ``confidence`` and ``is_secret`` (from 0.5 on).

    Returns doc_id, path, value, start, before, after, confidence, is_secret; one row for each
    occurrence, judged by its own surroundings. Without ``labelled`` findings the clear cases of ``rule_labels``
    train the forest; if these lack either kind, nothing can be told apart: the rules' own verdict
    holds, and unclear candidates count as secrets. NULL and empty texts have no candidates; a NULL
    path counts as an ordinary one.
    """
    candidates = staged(find_candidates(docs, doc_id, text, path), "candidates")
    model = train_forest(candidates.withColumn("label", rule_labels(candidates)) if labelled is None else labelled)
    if model is None:
        scored = candidates.withColumn("confidence", F.coalesce(rule_labels(candidates), F.lit(1)).cast("double"))
    else:
        rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(with_features(candidates))
        scored = model.transform(rows).withColumn("confidence", vector_to_array("probability")[1])
    return scored.select(*candidates.columns, "confidence", (F.col("confidence") >= 0.5).alias("is_secret"))


def mask_secrets(docs: DataFrame, findings: DataFrame, doc_id: str = "doc_id", text: str = "text", mask: str = MASK) -> DataFrame:
    """``docs`` with every occurrence of a document's confirmed secrets replaced by ``mask``.

    Longer values go first, so that one inside another leaves no remains. Values of under 12
    characters are replaced where they stand alone, and words, numbers and very short values only
    where they are assigned to a secret's name, so that other text stays. Other rows and columns
    stay as they are.
    """

    def places(secret: Column) -> Column:
        exact = F.concat(F.lit(r"\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
        alone = F.concat(F.lit("(?<![A-Za-z0-9])"), exact, F.lit("(?![A-Za-z0-9])"))
        common = secret.rlike(f"{WORDS}|^[0-9]+$|^.{{1,4}}$")
        return F.when(common, F.concat(F.lit(rf"(?<={ASSIGNMENT}[\"'`]?)"), exact)).when(F.length(secret) < 12, alone).otherwise(exact)

    shown = F.lit(re.sub(r"([\\$])", r"\\\1", mask))
    secrets = findings.where("is_secret").groupBy(F.col("doc_id").alias("_secret_id")).agg(F.collect_set("value").alias("_secrets"))
    longest = F.array_sort("_secrets", lambda a, b: F.length(b) - F.length(a))
    masked = F.aggregate(longest, F.col(text), lambda out, secret: F.regexp_replace(out, places(secret), shown))
    joined = docs.join(secrets, docs[doc_id] == F.col("_secret_id"), "left")
    return joined.withColumn(text, F.when(F.col("_secrets").isNull(), F.col(text)).otherwise(masked)).drop("_secret_id", "_secrets")
