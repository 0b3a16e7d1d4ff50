"""From raw documents to token ids for training a language model.

Each stage consumes the previous stage's output, and all but the last preserve the input schema,
including extra columns. Every stage accepts an empty DataFrame. Stage outputs are written as
Parquet to the shared checkpoint folder, so executor loss never recomputes an earlier stage.

    spark-submit corpus_pipeline.py FOLDER_WITH_DOCUMENTS OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm import byte_bpe, domains, language, minhash, mixing, substrings
from gridspark.llm.frames import storing_only_result
from gridspark.llm.signatures import MinHash
from gridspark.llm.tokenizing import tokenizer_file
from gridspark.session import build_session
from gridspark.sources.tables import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages labeled in `lang`.

    Documents with null text or no letters are dropped. Rows with a null `lang` are classified like
    any other. If `lang` is null in every row, all documents containing a letter are kept.
    """
    return language.filter_by_language(docs, language.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with MinHash, keeping the smallest id per cluster and all rows with a null id."""
    return minhash.drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also appear in a document with a smaller id.

    Documents that lose all their words are dropped. Those without such a passage are unchanged.
    """
    return substrings.drop_repeats(docs, window=50, length_column="n_chars")


def balance_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each language in proportion to the square root of its current token share.

    The expected token count is unchanged: some documents are dropped, and others are duplicated
    with the same id.
    """
    model = domains.train(docs.select("text", F.col("lang").alias("domain")))
    return mixing.resample(
        docs, mixing.fit_mixture(docs, model, mixing.temperature_weights(0.5))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and the round-trip check `is_lossless`.

    Null text produces no tokens. Existing columns with these names are overwritten.
    """
    tokenizer = byte_bpe.ByteBpe.from_rank_file(tokenizer_file("byte_bpe_50k.tiktoken"))
    original_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return (
        byte_bpe.encode(docs, tokenizer, with_decoded=True)
        .withColumn("n_tokens", F.size("token_ids").cast("long"))
        .withColumn("is_lossless", F.col("decoded_bytes") == original_bytes)
        .drop("text", "decoded_bytes")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", balance_domains),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = storing_only_result(stage)(spark, docs, sf_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokenized documents")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.source).write.parquet(
        arguments.output
    )
