"""Pipeline stages that prepare a training corpus, from raw documents to token ids.

Each stage takes a session, the previous stage's output and the corpus directory. All stages except the last
return only the ``documents`` columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally.llm.boilerplate import remove_boilerplate
from placetally.llm.bpe import encode_texts
from placetally.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from placetally.llm.decontamination import drop_contaminated
from placetally.llm.language import UNDETERMINED, fit_language_model, identify_languages
from placetally.llm.near_duplicates import drop_near_duplicates
from placetally.llm.queries import standard_vocabulary
from placetally.plans.lineage import (
    new_shared_path,
    releasing_tables,
    with_computed_once,
)
from placetally.sources.folders import StagingFolder, Folder

MIN_LANGUAGE_SHARE = 0.65


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are at least 65% one language, and set ``lang`` to that language.

    The model is trained on documents with a ``lang`` label; if there are none, the result is empty. Documents whose
    text is null or has no letters are dropped. Nulls in other columns and duplicate rows are preserved.
    """
    predictions = identify_languages(
        docs, fit_language_model(docs), carry=DOCUMENT_COLUMNS
    )
    accepted = predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SHARE)
    )
    return accepted.withColumn("lang", F.col("lang_pred")).select(*DOCUMENT_COLUMNS)


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in ten or more sources, and recompute ``n_chars``.

    Copies of a text count as one source, so a reprinted article loses only its boilerplate and is deduplicated by
    the next stage. Documents left with null or blank text are dropped. Nulls in other columns and duplicate rows
    are preserved.
    """
    cleaned = remove_boilerplate(
        docs, spare_reprints=True, carry=["doc_id", "lang", "source"]
    )
    non_blank = with_computed_once(cleaned, text=F.col("text")).filter(
        F.col("text").rlike(r"\S")
    )
    return non_blank.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Identical rows are
    deduplicated, and rows without an id are dropped. Texts that are null or have no words never match and are kept.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, min_similarity=0.8
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table. Nulls and uncontaminated duplicates are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``lang``, ``source``, token ``ids``, ``lossless`` and ``n_tokens``.

    ``lossless`` is true if the ids decode back to the original text. Null text is treated as empty and has no tokens.
    Nulls in other columns and duplicate rows are preserved.
    """
    encoded = encode_texts(
        docs, standard_vocabulary(), carry=["doc_id", "lang", "source"], verify=True
    )
    return encoded.withColumn("n_tokens", F.array_size("ids").cast("bigint"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", strip_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet to ``work_dir`` (by default a new directory under
    ``spark.checkpoint.dir``) and read back by the next stage. A rerun with the same ``work_dir`` resumes after the
    last completed stage. A stage's intermediate tables are deleted as soon as its output is written.
    """
    output_dir = Folder(spark, work_dir or new_shared_path(spark, "corpus"))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output_dir.holds(name):
            staging_dir = StagingFolder(output_dir, "_unfinished-")
            with releasing_tables():
                stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
            staging_dir.move_to(output_dir / name)
        docs = spark.read.parquet((output_dir / name).path)
    return docs
