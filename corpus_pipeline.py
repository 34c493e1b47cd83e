"""From raw documents to training tokens, one stage after the other.

Each stage works on all that the stage before it kept. Stages are written as
Parquet under the session's ``spark.checkpoint.dir`` and read again, so a lost
executor or a slow stage never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.components import saved
from chirpflow.llm.contamination import remove_contamination
from chirpflow.llm.language import UNDETERMINED, fit_language, predict_language
from chirpflow.llm.minhash import near_duplicate_documents
from chirpflow.llm.secrets import find_secrets, fit_markov, labelled_tokens, redact
from chirpflow.llm.sentencepieces import encode_pieces, read_model
from chirpflow.llm.sieve import may_hold
from chirpflow.sources.stages import new_run_dir, read_stage, write_stage


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text or letters; fill in missing languages.

    A language stays null where it cannot be told, as when no document has one to learn from.
    """
    judged = predict_language(docs.where(F.col("text").rlike(r"\p{L}")), fit_language(docs))
    told = F.when(F.col("lang_pred") != UNDETERMINED, F.col("lang_pred"))
    return judged.withColumn("lang", F.coalesce("lang", told)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    dropped = saved(spark, near_duplicate_documents(spark, docs).where("not kept").select("doc_id"))
    suspect = may_hold(dropped, F.col("doc_id"))
    return docs.where(~suspect).union(docs.where(suspect).join(dropped, "doc_id", "left_anti").select(*docs.columns))


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    clean = remove_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _measured(clean)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace keys, passwords and random-looking strings by a mask."""
    found = find_secrets(docs, fit_markov(labelled_tokens(docs)))
    return _measured(found.withColumn("text", redact(F.col("text"), F.col("secrets"))).select(*docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn every text into token ids."""
    return encode_pieces(docs, read_model()).select("doc_id", "lang", "source", "tokens")


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", decontaminate),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder`` and return the last one's table."""
    out = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        write_stage(stage(spark, docs, folder), f"{out}/{number}")
        docs = read_stage(spark, f"{out}/{number}")
    return docs
