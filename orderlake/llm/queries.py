"""The text operators applied to whole tables, as compact results.

Each function takes (spark, data_dir), reads `<table>.parquet` from that
folder and returns one row per document, page or match, with digests in place
of long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.alignment import aligned_tokens
from orderlake.llm.fingerprints import edited_fingerprints, near_copy_groups
from orderlake.llm.jaccard_join import linked_texts
from orderlake.llm.language import fit, identified
from orderlake.llm.licences import licence_notices
from orderlake.llm.mixing import DomainModel, drawn_evenly, fit_domains, mixed_to_targets
from orderlake.llm.nearest import nearest_vectors
from orderlake.llm.passages import without_repeated_passages
from orderlake.llm.periodic import without_periodic_runs
from orderlake.llm.secrets import listed, with_secrets
from orderlake.llm.segmentation import sampled_segmentations, spelled
from orderlake.llm.storage import shared_folder
from orderlake.llm.threads import conversations, plain, turns
from orderlake.llm.warc import read_archives, write_archives

#: Wanted multiples of each domain's present tokens.
DOMAIN_WEIGHTS = {"clean": 1.2, "junk": 0.3, "toxic": 0.0}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the size of its set of five-word shingles and its group of near copies."""
    found = linked_texts(_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many words lie in passages that an earlier one holds, and a digest of the rest."""
    found = without_repeated_passages(_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("words").alias("n_words"), F.col("removed").alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"), "intervals")


def domains_of(docs: DataFrame, labels: DataFrame) -> DomainModel:
    """Learn the domains toxic, junk (of low quality) and clean from labels and the texts of a draw of their documents."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk").when(F.col("quality") == 1, "clean")
    drawn, sizes = drawn_evenly(labels.select("doc_id", domain.alias("domain")), "doc_id")
    # The draw has a fixed size, so it goes to the texts instead of the texts to it.
    return fit_domains(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), common=sizes)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its words, its share in each domain, and how often it should occur in the mix."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = domains_of(docs, _table(spark, data_dir, "labels"))
    found, domains = mixed_to_targets(docs, model, DOMAIN_WEIGHTS, with_text=False)
    return found.select("doc_id", "tokens", *(F.col("shares")[k].alias(f"share_{d}") for k, d in enumerate(domains)), "rate")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page its record as read back from web archives that hold all pages."""
    folder = shared_folder(spark, "archives")
    write_archives(_table(spark, data_dir, "pages"), folder)
    found = read_archives(spark, folder)
    return found.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", F.col("kind").alias("record_type"), "refers_to")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the credentials in it: counts, places, and a digest of the strong ones' places."""
    found = with_secrets(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    strong = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    counts = [count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document into pieces of a public vocabulary, and a digest of the text they decode to."""
    found = sampled_segmentations(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
    return found.withColumn("text_sha256", F.sha2(spelled(F.col("pieces")), 256))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    return nearest_vectors(_table(spark, data_dir, "embeddings"), "id % 100 = 0")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences named or quoted in documents, with their places."""
    return licence_notices(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its MinHash fingerprint, that of an edited form, and their likeness."""
    marks = [F.lower(F.hex(c)).alias(c) for c in ("fingerprint", "edited_fingerprint")]
    found = edited_fingerprints(_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("chars").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), *marks, "near_edited", "near_next")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its group of near copies, found through the bands of their fingerprints."""
    return near_copy_groups(_table(spark, data_dir, "documents")).select(F.col("id").alias("doc_id"), F.col("group").alias("group_id"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its language, predicted by a model that has not seen a fixed quarter of the documents."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(docs.where(~held_out))
    found = identified(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("confidence").alias("score"))


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how the tokens of two tokenizers line up, and how common its linked pairs are in all documents."""
    found = aligned_tokens(_table(spark, data_dir, "documents"))
    names = {"n_a": "first_tokens", "n_b": "second_tokens", "n_groups": "groups", "n_links": "links", "n_best": "best_links", "count_sum": "count_sum"}
    digest = F.when(F.col("alignment") == "", "").otherwise(F.sha2("alignment", 256))
    return found.select(F.col("id").alias("doc_id"), *[F.col(c).alias(n) for n, c in names.items()], digest.alias("groups_sha256"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document its runs of repeated words, the one repeated most often, and digests of all runs and of the text without repeats."""
    found = without_periodic_runs(docs)
    # Runs come by start and period, so the first of equals stays.
    most = F.aggregate("runs", F.try_element_at("runs", F.lit(1)), lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(F.col("most.length") * 1000 / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )


def conversation_texts(rows: DataFrame) -> DataFrame:
    """Per conversation what its formatted text gives back: its turns, and what a model learns to write.

    Each row answers the one before it by turn.  Rows of one turn are ordered
    by role and text; a NULL turn comes first.
    """
    placed = rows.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")))
    messages = placed.select(
        F.struct("conv_id", "place").alias("id"), F.struct("conv_id", (F.col("place") - 1).alias("place")).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )
    found = conversations(messages).withColumn("text", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    learned = F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: plain(s["text"]))
    read = found.select(F.col("root.conv_id").alias("conv_id"), "text", turns(F.col("text")).alias("turns"), F.array_join(learned, "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.length("text").cast("long").alias("formatted_chars"),
    )
