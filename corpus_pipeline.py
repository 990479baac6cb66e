"""Turn raw documents into training tokens: filter by language, deduplicate, mix sources and tokenize.

Each stage consumes the full output of the previous one, and all but the last preserve their input columns,
regardless of name. No stage truncates long texts, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from fxmill.llm.block_naming import drop_exact_duplicates
from fxmill.llm.frames import store, stores_result
from fxmill.llm.jaccard_join import drop_near_duplicates
from fxmill.llm.language_id import fit_language_model, filter_by_language
from fxmill.llm.mixing import cyclic_weights, mix_sources
from fxmill.llm.tables import read_table, configure_arrow_batch_size
from fxmill.llm.tokenizing import encode_and_check


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labeled rows and drop texts that it cannot classify with confidence.

    Drops null texts, texts without letters, noise and texts in unknown languages. Duplicate rows are kept or
    dropped together. If no row has a language label, all rows are dropped.
    """
    configure_arrow_batch_size(spark)
    return filter_by_language(docs, fit_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null ids rank lowest; null and empty texts compare equal."""
    configure_arrow_batch_size(spark)
    return drop_exact_duplicates(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest id in each group.

    Null ids rank last. Null texts and texts without words are kept, and identical rows are reduced to one.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Upsampling produces identical rows.

    A null source forms its own group, a null text has zero words, and duplicate rows count as separate documents.
    """
    return mix_sources(docs, cyclic_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token ids and verify the round trip. A null text has no token ids."""
    configure_arrow_batch_size(spark)
    return encode_and_check(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_similar),
    ("mix_sources", mix),
    ("sentencepiece", encode),
]


@stores_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents table, materializing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
