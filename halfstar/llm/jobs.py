"""Jobs over a corpus directory that stores each table as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from halfstar.functions.sql import aliased_columns
from halfstar.llm.conversations import gather_conversations
from halfstar.llm.embedding_duplicates import embedding_duplicates
from halfstar.llm.identifiers import KINDS
from halfstar.llm.jaccard import jaccard_groups
from halfstar.llm.link_counts import count_links
from halfstar.llm.mixing import Mix, mix_sources, rotating_weights
from halfstar.llm.packing import pack
from halfstar.llm.prefix_trie import build_trie
from halfstar.llm.quotations import link_quotations
from halfstar.llm.repair import repair_conversations, repair_report
from halfstar.llm.sanitising import sanitise
from halfstar.llm.search import quantise, top_k
from halfstar.llm.token_shards import read_token_shards, write_token_shards
from halfstar.llm.tokens import split_documents
from halfstar.llm.toxicity import ToxicityModel, train_toxicity
from halfstar.llm.url_filter import build_url_filter
from halfstar.llm.warc import read_archives, write_archives
from halfstar.sources.versions import publish_version

QUANTISATION = 1024
QUERY_SPACING = 100
SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.7
HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 3 = 1, false)"
SEQUENCE_LENGTH = 2048
SEPARATOR_ID = 0
END_OF_TEXT_ID = 50256


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 matches by fixed-point inner product for each id divisible by 100."""
    vector = quantise(col("embedding"), QUANTISATION).alias("vector")
    vectors = read_corpus_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k(vectors, vectors.filter(f"vec_id % {QUERY_SPACING} = 0"), k=10)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with at least 75% Jaccard similarity on five-word shingles."""
    return jaccard_groups(read_corpus_table(spark, data_dir, "documents"))


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's exact and near-duplicates, excluding transitive matches."""
    return count_links(read_corpus_table(spark, data_dir, "documents"))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings with the same label and cosine similarity >= 0.98."""
    return embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def training_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as binary shards of packed token ids, and return each sequence."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return read_token_shards(
        write_token_shards(docs, output_dir, END_OF_TEXT_ID, SEQUENCE_LENGTH)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return build_balanced_mix(read_corpus_table(spark, data_dir, "documents")).plan()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out of training."""
    score = train_toxicity_model(spark, data_dir).score("text")
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", *aliased_columns(held_out=HELD_OUT), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's identifier counts, identifier span digest and all spans to redact."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    counts = {
        f"n_{kind}": f"bigint(size(filter(spans, s -> s.kind = '{kind}')))"
        for kind in KINDS
    }
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return sanitise(docs).select(
        "doc_id",
        *aliased_columns(
            **counts,
            base_sha256=f"sha2({format_spans_sql(f'filter(spans, s -> s.kind IN {KINDS})')}, 256)",
            spans=format_spans_sql("spans"),
        ),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, then read them back and return each record's metadata."""
    records = read_archives(
        write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within packed sequences of 2,048 tokens."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def linked_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thread ``messages`` into conversation turns based on the text they quote."""
    return link_quotations(read_corpus_table(spark, data_dir, "messages"))


def repaired_conversations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair conversations so roles alternate, publish them, and report their defects and edits."""
    conversations = gather_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )
    version = publish_version(
        spark, output_dir, conversations=repair_conversations(conversations)
    )
    return repair_report(version.read("conversations"))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation prefix with its last turn and the words saved by prefix caching."""
    conversations = gather_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )
    return build_trie(conversations).with_texts(conversations)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked using the ``url_rules`` and ``blocked_urls`` tables."""
    filter_tables = (
        read_corpus_table(spark, data_dir, name)
        for name in ("blocked_urls", "url_rules")
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return build_url_filter(*filter_tables).judge(pages)


def train_toxicity_model(
    spark: SparkSession, data_dir: str, groups: DataFrame | None = None
) -> ToxicityModel:
    """Train the toxicity model on positive labels, excluding the held-out third.

    Labels often come from reports, so their positive rate is unrepresentative and the class prior
    is estimated instead.
    """
    labels = read_corpus_table(spark, data_dir, "labels").filter(f"NOT {HELD_OUT}")
    docs = read_corpus_table(spark, data_dir, "documents")
    return train_toxicity(docs, labels.filter("toxic = 1"), groups=groups)


def build_balanced_mix(docs: DataFrame) -> Mix:
    """Mix sources with weights 1, 2, 3, preserving total word count and language proportions."""
    return mix_sources(
        docs, rotating_weights(docs, SOURCE_WEIGHTS), stratum_column="lang"
    )


def build_packing_plan(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Chunk and pack ``docs``. Each chunk has a token id checksum, plus the ids if ``with_ids``."""
    chunks = split_documents(docs, SEQUENCE_LENGTH, SEPARATOR_ID)
    chunks = chunks.withColumn("ids_crc32", crc32("ids"))
    return pack(chunks if with_ids else chunks.drop("ids"), SEQUENCE_LENGTH)
