"""Predefined queries that each run one operator, as in production, on a full source table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm import (
    byte_bpe,
    domains,
    embedding_dedup,
    language,
    minhash,
    mixing,
    neighbours,
    ppm,
    substrings,
    token_files,
    unigram,
    url_filter,
)
from gridspark.llm.count_models import score_documents
from gridspark.llm.frames import WORD_PATTERN
from gridspark.llm.signatures import MinHash
from gridspark.llm.tokenizing import BatchTokenizer, tokenizer_file
from gridspark.sources.tables import table_path
from gridspark.storage.scratch import scratch_folder

# Fixed allow/block rules, keyed by host and path prefix.
URL_RULES = {
    "com/": url_filter.ALLOW,
    "example.com/en/": url_filter.BLOCK,
    "www.example.com/en/": url_filter.ALLOW,
    "net/es/": url_filter.BLOCK,
    "net/fr/": url_filter.BLOCK,
}


def minhash_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents with a word-bigram Jaccard similarity of at least 0.8."""
    scheme = MinHash(shingle_words=2, threshold=0.8)
    return minhash.near_duplicate_classes(_read(spark, source, "documents"), scheme)


def embedding_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate vectors with the same label and cosine similarity of at least 0.93."""
    vectors = _read(spark, source, "embeddings")
    return embedding_dedup.near_duplicate_vectors(
        vectors, threshold=0.93, within="label"
    )


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = _read(spark, source, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter("vec_id % 100 = 0"), k=10
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on rule-labelled pages."""
    pages = _read(spark, source, "pages").select("page_id", "url")
    model = url_filter.train(url_filter.apply_rules(pages, URL_RULES))
    return url_filter.classify_urls(pages, model, URL_RULES).drop("url")


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return word counts and digests."""
    deduplicated_df = substrings.remove_repeats(
        _read(spark, source, "documents"), window=50
    )
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0)
    return deduplicated_df.select("doc_id", "n_removed", words.alias("words")).select(
        "doc_id",
        (F.size("words") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("words", " "), 256).alias("kept_sha256"),
    )


def domain_mixing(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's sampling rate and copy count to upsample low-resource languages.

    The domains are the values of `lang`. Each domain's target token share is proportional to the
    square root of its current token count. `posteriors` maps each domain to its posterior
    probability for the document.
    """
    documents = _read(spark, source, "documents")
    model = domains.train(documents.select("text", F.col("lang").alias("domain")))
    mixture = mixing.fit_mixture(documents, model, mixing.temperature_weights(0.5))
    names = F.lit(
        [language.UNDETERMINED if name is None else name for name in model.domains]
    )
    posteriors = F.map_from_arrays(names, "posteriors").alias("posteriors")
    return mixture.rates.select(
        "doc_id", "n_rows", "n_tokens", posteriors, "rate", "copies"
    )


def byte_bpe_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    codec = byte_bpe.ByteBpe.from_rank_file(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode(
        _read(spark, source, "documents"), codec, with_decoded=True
    )
    decimal_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents is held out of training."""
    documents = _read(spark, source, "documents").withColumn(
        "held_out", _is_in_fold(2, 4)
    )
    model = language.train(documents.filter("NOT held_out"))
    return language.identify(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def ppm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's log probability under a PPM model and a word unigram baseline.

    A fifth of the documents is held out of training.
    """
    documents = _read(spark, source, "documents")
    train_df = documents.filter(~_is_in_fold(1, 5))
    baseline = unigram.train(train_df)
    scores = score_documents(
        documents, {"words": baseline, "bytes": ppm.train(train_df)}
    )
    return scores.select(
        "doc_id",
        _is_in_fold(1, 5).alias("held_out"),
        F.col("words.n_items").alias("n_tokens"),
        "words.n_known",
        F.lit(baseline.training_items).cast("long").alias("train_tokens"),
        F.col("words.log_p").alias("base_score"),
        F.col("bytes.log_p").alias("score"),
        F.expr("-bytes.log_p / log10(2) / bytes.n_items").alias("bits_per_byte"),
    )


def token_file_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum."""
    tokenizer = BatchTokenizer.from_file(
        tokenizer_file("word_bpe_49k.json"), by_word=True
    )
    folder = f"{scratch_folder(spark, 'tokens')}/tokens"
    token_files.write_token_files(
        _read(spark, source, "documents"), tokenizer, folder, end_id=2
    )
    stored = token_files.read_token_files(spark, folder, as_bytes=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def _read(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source, name))


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
