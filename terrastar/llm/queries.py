"""The queries over whole tables: each takes a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from terrastar.llm import byte_tokens, decontamination, jaccard_join, language_id, lexical_search, packing, prefix_trie, quality, suffix_dedup, token_files, toxicity, url_filter, vector_search
from terrastar.llm.stages import small_batches
from terrastar.llm.textops import fold
from terrastar.session import new_run_dir

URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def judge_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each page's host, path, deciding rule and verdict under ``URL_RULES``."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_filter.judge_urls(spark, _table(spark, sf_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages, and a digest of the items."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    hits = decontamination.benchmark_hits(spark, _table(spark, sf_dir, "benchmark"), docs)
    items = F.array_join(F.array_sort(F.transform("hits.items", lambda i: i.cast("string"))), ",")
    return hits.select("doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("bigint").alias("n_items"),
                       F.sha2(items.cast("binary"), 256).alias("items_sha256"),
                       (F.col("hits.n_hit") > 0).alias("contaminated"))


def encode_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids as compact files, and report each document as read back."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, sf_dir, "documents"), path, "$TOKENIZER_DIR/word_bpe_49k.json", end_id=1)
    return token_files.read_token_files(spark, path)


def pack_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place all documents' tokens into sequences of 1024."""
    return packing.pack_documents(spark, _table(spark, sf_dir, "documents"), "$TOKENIZER_DIR/byte_bpe_50k.json", end_id=2)


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's chance of being toxic, learned without the labels of one fold in five."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = _table(spark, sf_dir, "labels").filter((fold("doc_id", 5) != 0) & F.col("toxic").isNotNull())
    prior = labels.agg(F.avg("toxic").alias("share")).first()["share"] or 0.0
    model = toxicity.train_toxicity(docs.filter(fold("doc_id", 5) != 0), labels.filter("toxic = 1"), prior)
    return (docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"),
                        toxicity.toxicity_score(spark, model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def grade_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's expected grade and its chance of a grade that is fit for training.

    Ratings have three grades: 0 for poor text, 1 for good text that is toxic, 2 for good text.
    One fold in five is held out of the training.
    """
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    ratings = (_table(spark, sf_dir, "labels").filter(fold("doc_id", 5) != 0)
               .select("doc_id", F.when(F.col("quality") == 0, 0).otherwise(F.col("quality") + 1 - F.col("toxic")).alias("grade")))
    model = quality.train_quality(docs, ratings, grades=3)
    return (docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), quality.grade_texts(spark, model, F.col("text")).alias("g"))
            .select("doc_id", "held_out", F.col("g.expected").alias("expected_grade"), F.col("g.reaches")[0].alias("chance_fit"),
                    F.col("g.reaches")[1].alias("chance_best"))
            .withColumn("selected", F.col("chance_fit") >= 0.5))


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, learned without one fold in four."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train_language_model(docs.filter(fold("doc_id", 4) != 2))
    found = language_id.predict_language(spark, model, F.col("text"))
    return (docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), found.alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))


def search_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, sf_dir, "embeddings")
    return vector_search.nearest_neighbours(spark, vectors, vectors.filter("vec_id % 20 = 0"))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near duplicates by five-word shingles."""
    return jaccard_join.near_duplicates(spark, _table(spark, sf_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, what is left without runs of 50 bytes that an earlier document has."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    cut = suffix_dedup.remove_repeats(spark, docs)
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "deduplicated.n_removed",
                      "deduplicated.n_spans", F.sha2("deduplicated.kept", 256).alias("kept_sha256"))


def encode_and_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's byte-level token ids, and what decoding them gives, as digests."""
    small_batches(spark)
    ranks = "$TOKENIZER_DIR/byte_bpe_50k.tiktoken"
    ids = _table(spark, sf_dir, "documents").select("doc_id", byte_tokens.encode_text(F.col("text"), ranks).alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(byte_tokens.decode_ids(F.col("ids"), ranks)["data"], 256).alias("decoded_sha256"))


def trace_shared_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prefix trie of all conversations, each starting like the first of its group of five ids."""
    turns, own = _table(spark, sf_dir, "conversations"), F.col("conv_id")
    edits = turns.select("conv_id").distinct().select("conv_id", (own - own % 5).alias("base"), fold("conv_id", 9).alias("head"))
    return prefix_trie.prefix_trie(spark, turns, edits)


def rank_documents_for_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 best documents for the words of every benchmark item."""
    items = _table(spark, sf_dir, "benchmark")
    found = lexical_search.search_documents(spark, items, _table(spark, sf_dir, "documents"))
    return found.select(F.col("item").cast(items.schema["item_id"].dataType).alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")
