"""The text jobs over a folder of tables, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.llm import archive, credentials, decontaminate, infill, language, licenses, lines, neighbours, privacy, quality, segment, simhash
from tabstudy.llm.spans import of_kinds, ordered, written
from tabstudy.session import read_table


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its SimHash over 3-word shingles and the component of texts within 2 bits."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many of its words repeat benchmark passages of ten words, and which items they are from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs.select("text", "doc_id"), read_table(spark, tables_dir, "benchmark"))
    items = decontaminate.matched_items()
    return found.select(
        "row.doc_id",
        "n_words",
        decontaminate.hit_words().alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def held_out(key: str) -> Column:
    """Whether a row is kept from training: a fourth of all keys."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its language, by a model that never saw the held-out fourth."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.train(docs.where(~held_out("doc_id")))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its license phrases and the notices that were found with few edits.

    ``score`` is 1 where an exact phrase stands, else the unedited share of the
    best notice, 0 without any.
    """
    found = licenses.scan(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.transform("places", lambda p: p["label"])
    more = F.transform("spans", lambda s: s["label"])
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    whole = F.transform("spans", lambda s: F.greatest(F.lit(0.0), 1 - s["edits"] / (s["end"] - s["start"])))
    return found.select(
        "row.doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["word"])).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["word"])).alias("last_word"),
        listed(base).alias("base_labels"),
        listed(F.concat(base, more)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max(whole), F.lit(0.0))).alias("score"),
    )


def _counted(spans: DataFrame, kinds: list[str], base_kinds: list[str], start_first: bool) -> DataFrame:
    """Per document the number of spans of each base kind, a digest of these spans, and all spans as text."""
    listed = spans.select("row.doc_id", ordered(F.col("spans"), kinds, start_first).alias("spans"))
    return listed.select(
        "doc_id",
        *(F.size(of_kinds(F.col("spans"), [k])).cast("long").alias(f"n_{k}") for k in base_kinds),
        F.sha2(written(of_kinds(F.col("spans"), base_kinds)).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document where personal data and the words that reveal it stand."""
    found = privacy.find_personal_data(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return _counted(found, privacy.KINDS, privacy.BASE_KINDS, start_first=False)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document where passwords, keys and random strings stand."""
    found = credentials.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return _counted(found, credentials.KINDS, credentials.BASE_KINDS, start_first=True)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then read the archive's index: each page's record type, payload size and digest."""
    index = archive.read_index(archive.write_archive(read_table(spark, tables_dir, "pages"), revisit_from=0))
    return index.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by cosine."""
    found = neighbours.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its text without lines that are equal to an earlier line or one word away from it."""
    found = lines.dedup_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "text", "n_lines", "n_kept")


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two distinct random segmentations of every document, for training that is robust to how words are cut.

    Each is decoded again; ``decoded_sha256`` is the digest of the text it stands for.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = segment.encode(docs, segment.load_vocabulary(), k=2, with_text=True)
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    return found.select("row.doc_id", "sample", "pieces", "log_probability", "log_inclusion", digest)


def fill_in_middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-middle example, and digests of the example and of the text rebuilt from it."""
    found = infill.fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select(
        "row.doc_id",
        F.col("n_lines").alias("n"),
        "form",
        F.length("prefix").cast("long").alias("prefix_chars"),
        F.length("middle").cast("long").alias("middle_chars"),
        digest(F.col("output")).alias("output_sha256"),
        digest(infill.restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its measures, and whether it stays by its own rules and its host's."""
    docs = read_table(spark, tables_dir, "documents")
    found = quality.judge(docs, quality.host_of(F.col("source")), keep=["doc_id"])
    return found.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host", "host_rejected")
