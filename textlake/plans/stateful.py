"""Named jobs that keep state: streams into the lake, trained models, serving tables.

Each job takes ``(spark, data_dir)``, writes under a fresh run folder of the
session's shared checkpoint folder and returns the table it produced, read
back from storage.  Streams replay the stored message tables through the file
source with ``availableNow``; in production the same functions take the
broker stream and a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlake.config import run_folder
from textlake.functions.dictionaries import MAX_DICTIONARY_ROWS, bounded_rows
from textlake.functions.text import found_links, hashtags
from textlake.models import clustering as cl
from textlake.models import external as ex
from textlake.models import registry as rg
from textlake.models import sentiment as se
from textlake.models import subject as sb
from textlake.models import topics as tp
from textlake.operators import articles as ar
from textlake.operators.common import explode_values
from textlake.operators import datasets as ds
from textlake.operators import features as fe
from textlake.operators import hashtags as ht
from textlake.operators import keywords as kw
from textlake.operators import nlp
from textlake.operators import qa
from textlake.operators import weak as wk
from textlake.plans import queries as Q
from textlake.sinks import tables as tb
from textlake.sources.tables import read_table, stream_table
from textlake.streaming import jobs as sj


def post_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post feeds' messages as a stream."""
    return stream_table(spark, data_dir, Q.POSTS)


def article_messages_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The article topic's messages as a stream."""
    return stream_table(spark, data_dir, Q.ARTICLES, max_files_per_trigger=max_files_per_trigger)


# ---------------------------------------------------------------------------
# Lake ingest
# ---------------------------------------------------------------------------


def post_bronze_ingest(spark: SparkSession, data_dir: str, topic: str = "mixed_posts", trigger: str | None = None,
                       available_now: bool = True, root: str | None = None) -> DataFrame:
    """Land one feed as bronze rows through a checkpointed stream and return the landed table."""
    root = run_folder(spark, "post-bronze", root)
    bronze = sj.post_stream(post_messages_stream(spark, data_dir), topic).select(*Q.po.BRONZE_COLS)
    sj.finish(sj.append_parquet(bronze, f"{root}/bronze", f"{root}/checkpoint", trigger, available_now))
    return spark.read.parquet(f"{root}/bronze")


def article_bronze_ingest(spark: SparkSession, data_dir: str, trigger: str | None = None,
                          available_now: bool = True, root: str | None = None) -> DataFrame:
    """Land the article topic as ten typed columns through a checkpointed stream."""
    root = run_folder(spark, "article-bronze", root)
    arts = ar.parse_articles(article_messages_stream(spark, data_dir))
    sj.finish(sj.append_parquet(arts, f"{root}/bronze", f"{root}/checkpoint", trigger, available_now))
    return spark.read.parquet(f"{root}/bronze").select(*ar.ARTICLE_FIELDS)


# ---------------------------------------------------------------------------
# Hashtag streams
# ---------------------------------------------------------------------------


def trending_hashtags_stream(spark: SparkSession, data_dir: str, topic: str = "mixed_posts",
                             trigger: str | None = None, available_now: bool = True,
                             root: str | None = None) -> DataFrame:
    """Running all-time hashtag counts of a feed; the serving table is replaced after every micro-batch."""
    root = run_folder(spark, "trending", root)
    bronze = sj.post_stream(post_messages_stream(spark, data_dir), topic)
    sj.finish(sj.trending_hashtags(bronze, f"{root}/trending_hashtags", f"{root}/checkpoint", trigger, available_now))
    return spark.read.parquet(f"{root}/trending_hashtags").orderBy(F.col("count").desc(), F.col("hashtag"))


def trending_hashtags_approx(spark: SparkSession, data_dir: str, topic: str = "mixed_posts") -> DataFrame:
    """Top 20 hashtags of a feed with bounded state (Misra-Gries counters), estimates never below the truth.
    """
    root = run_folder(spark, "trending-approx")
    bronze = sj.post_stream(post_messages_stream(spark, data_dir), topic)
    sj.finish(sj.approx_trending(bronze, f"{root}/state", f"{root}/top", f"{root}/checkpoint", available_now=True))
    return spark.read.parquet(f"{root}/top").orderBy("rank")


def post_dedup_stream(spark: SparkSession, data_dir: str, topic: str = "mixed_posts",
                      root: str | None = None) -> DataFrame:
    """A feed's posts with repeated ids dropped within a 10-minute watermark on post time."""
    root = run_folder(spark, "post-dedup", root)
    deduped = sj.dedup_stream(sj.post_stream(post_messages_stream(spark, data_dir), topic))
    deduped = deduped.select(*Q.po.BRONZE_COLS, "event_time")
    sj.finish(sj.append_parquet(deduped, f"{root}/posts", f"{root}/checkpoint", available_now=True))
    return spark.read.parquet(f"{root}/posts")


def stream_preview(spark: SparkSession, data_dir: str, topic: str = "mixed_posts", max_files_per_trigger: int | None = None) -> DataFrame:
    """Console preview of each micro-batch; returns the batches and the rows shown."""
    messages = stream_table(spark, data_dir, Q.POSTS, max_files_per_trigger=max_files_per_trigger)
    bronze = sj.post_stream(messages, topic).select("id_str", "created_at", "text")
    with sj.BatchMetrics(spark, f"{run_folder(spark, 'preview')}/progress") as metrics:
        query = sj.finish(sj.preview(bronze, 50, available_now=True))
    return metrics.of(query).select("batch_id", "rows", F.least(F.col("rows"), F.lit(50)).alias("shown"))


def stream_batch_metrics(spark: SparkSession, data_dir: str, topic: str | None = "mixed_posts",
                         max_files_per_trigger: int | None = None, root: str | None = None) -> DataFrame:
    """Land a topic and record each micro-batch's row count and duration in a progress table."""
    root = run_folder(spark, "batch-metrics", root)
    messages = stream_table(spark, data_dir, Q.POSTS, max_files_per_trigger=max_files_per_trigger)
    bronze = sj.post_stream(messages, topic).select(*Q.po.BRONZE_COLS)
    with sj.BatchMetrics(spark, f"{root}/progress") as metrics:
        query = sj.finish(sj.append_parquet(bronze, f"{root}/bronze", f"{root}/checkpoint", available_now=True, name="bronze_ingest"))
    return metrics.of(query)


def raw_post_collection(spark: SparkSession, data_dir: str, n: int = 50000, run: int = 0) -> DataFrame:
    """Collect n posts into a raw table named by run number: the mixed feed up to n // 2, the on-subject
    feed for the rest, each micro-batch taking only what the committed rows still lack."""
    root = run_folder(spark, "raw-collection")
    raw = f"{root}/raw_{run}"
    bronze = sj.post_stream(post_messages_stream(spark, data_dir), None)
    q = sj.collect_raw(bronze, raw, f"{root}/checkpoint", n, run, available_now=True)
    sj.finish(q)
    return spark.read.parquet(raw).drop("batch_id")


def entity_stream(spark: SparkSession, data_dir: str, topic: str = "mixed_posts", trigger: str | None = None,
                  available_now: bool = True, root: str | None = None, max_rows: int = MAX_DICTIONARY_ROWS) -> DataFrame:
    """Bronze posts of a feed with one row per gazetteer entity, appended by a checkpointed stream."""
    root = run_folder(spark, "entities", root)
    bronze = sj.post_stream(post_messages_stream(spark, data_dir), topic)
    cols = ["id_str", "created_at", "source", "text", "hash"]
    names = nlp.Gazetteer(Q.lexicon(spark, data_dir), max_rows)

    def entities_of(batch: DataFrame) -> DataFrame:
        found = explode_values(names.find(batch.select(*cols)), cols, F.col("found"), "e")
        return found.select(*cols, F.struct("e.ner", "e.word").alias("ner"))

    sj.finish(sj.idempotent_append(bronze, f"{root}/entities", f"{root}/checkpoint", trigger, available_now, entities_of))
    return spark.read.parquet(f"{root}/entities").drop("batch_id")


# ---------------------------------------------------------------------------
# Sentiment models
# ---------------------------------------------------------------------------


def _sentiment_train(spark: SparkSession, data_dir: str, orders, vocab: int, name: str, root: str):
    raw = read_table(spark, data_dir, "sentiment_corpus", spread=True)
    # The corpus always has the six string columns of the labelled CSV, in order.
    corpus = raw.select(*[F.col(f.name).cast(f.dataType) for f in se.CORPUS_SCHEMA.fields])
    split = se.fractional_split(corpus).persist()
    model = se.fit_sentiment(split.where(F.col("split") == "train"), se.sentiment_pipeline(orders, vocab))
    path = f"{root}/models/{name}"
    model.write().overwrite().save(path)
    rg.record_run(spark, f"{root}/model_info", name, path)
    report = se.evaluate(model, split)
    rows = report.collect()
    split.unpersist()
    return spark.createDataFrame(rows, report.schema), path


def sentiment_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the n-gram sentiment model, save it with a run record and report validation and test metrics."""
    report, _ = _sentiment_train(spark, data_dir, (1, 2, 3), 5460, "sentiment_ngram", run_folder(spark, "sentiment"))
    return report


def sentiment_unigram_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the unigram sentiment model and report validation and test metrics."""
    report, _ = _sentiment_train(spark, data_dir, (1,), 65536, "sentiment_unigram", run_folder(spark, "sentiment"))
    return report


def sentiment_stream_score(spark: SparkSession, data_dir: str, topic: str = "mixed_posts",
                           trigger: str | None = None, available_now: bool = True,
                           root: str | None = None) -> DataFrame:
    """Score a feed's stream with the saved sentiment model (target values 0 or 4)."""
    root = run_folder(spark, "sentiment-stream", root)
    name = "sentiment_ngram"
    model = rg.saved_model(spark, root, name, lambda: _sentiment_train(spark, data_dir, (1, 2, 3), 5460, name, root)[1])
    bronze = sj.post_stream(post_messages_stream(spark, data_dir), topic)
    scored = se.predict(model, bronze).select("id_str", "text", "prediction")
    sj.finish(sj.append_parquet(scored, f"{root}/scores", f"{root}/checkpoint", trigger, available_now))
    return spark.read.parquet(f"{root}/scores")


# ---------------------------------------------------------------------------
# Labelled dataset and subject classifier
# ---------------------------------------------------------------------------


def build_labelled_dataset(spark: SparkSession, data_dir: str, root: str, version: int = 0,
                           sizes: dict | None = None) -> DataFrame:
    """Deduplicate, split, fit the label model, label, number and store one dataset version.

    ``sizes`` (test, dev, label_model) replaces the splits' default sizes.
    """
    lists = Q.keyword_lists(spark, data_dir)
    dedup = Q.dataset(spark, data_dir)
    ds.save_table(dedup, f"{root}/dedup", version)
    split = wk.rule_votes(ds.exact_split(spark.read.parquet(f"{root}/dedup/version={version}"), **(sizes or {})), lists).persist()
    model = wk.fit_label_model(split.where(F.col("split") == "label_model"))
    labelled = kw.keyword_flag(wk.weak_labels(split, model), lists)
    in_lm = F.col("split") == "label_model"
    out = labelled.select(
        F.lit(version).cast("int").alias("version"), "split", "text_id", "id", "id_str", "text",
        F.when(in_lm, F.lit(None)).otherwise(F.col("label")).cast("int").alias("label"),
        F.when(in_lm, F.lit(None)).otherwise(F.col("slabel")).cast("int").alias("slabel"),
    )
    ds.save_splits(out, f"{root}/labelled")
    split.unpersist()
    return ds.load_splits(spark, f"{root}/labelled", version)


def labelled_dataset_build(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """Build and store one version of the weakly labelled dataset."""
    return build_labelled_dataset(spark, data_dir, run_folder(spark, "dataset"), version)


def versioned_dataset_store(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """Store a version, list versions, reload it and export the hand-corrected copy."""
    root = run_folder(spark, "dataset-store")
    build_labelled_dataset(spark, data_dir, root, version)
    latest = ds.latest_hand_labels(read_table(spark, data_dir, "hand_labels"), version)
    reloaded = ds.load_splits(spark, f"{root}/labelled", version)
    corrected = ds.apply_hand_labels(reloaded, latest).drop("label_name")
    ds.save_splits(corrected.select(*reloaded.columns, "hand"), f"{root}/corrected")
    stored = ds.load_splits(spark, f"{root}/corrected", version)
    listing = ds.list_versions(spark, f"{root}/labelled")
    return stored.groupBy("version", "split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("hand").alias("hand_labelled")
    ).join(listing, "version")


def _subject_model(spark: SparkSession, data_dir: str, root: str, sizes: dict | None = None):
    data = build_labelled_dataset(spark, data_dir, root, sizes=sizes)
    model = sb.fit_subject(data.where(F.col("split") == "train"))
    path = f"{root}/models/subject"
    model.write().overwrite().save(path)
    rg.record_run(spark, f"{root}/model_info", "subject", path)
    return data, model, path


def subject_classifier_train(spark: SparkSession, data_dir: str, sizes: dict | None = None,
                             root: str | None = None) -> DataFrame:
    """Train the subject classifier on weak labels of the train split and report it on the dev split.

    The default split sizes leave nothing to train on below about 11,500
    distinct posts; ``sizes`` (test, dev, label_model) sets smaller ones.
    """
    data, model, _ = _subject_model(spark, data_dir, run_folder(spark, "subject", root), sizes)
    rep = sb.report(model, data.where(F.col("split") == "dev"))
    return spark.createDataFrame(rep.collect(), rep.schema)


def corrected_label_retrain(spark: SparkSession, data_dir: str, version: int = 0, sizes: dict | None = None,
                            root: str | None = None) -> DataFrame:
    """Train the subject classifier on weak labels and again on hand-corrected ones; compare both on hand-labelled test posts."""
    root = run_folder(spark, "subject-corrected", root)
    data = build_labelled_dataset(spark, data_dir, root, sizes=sizes)
    edits = ds.latest_hand_labels(read_table(spark, data_dir, "hand_labels"), version).where("hand_label in (0, 1)")
    coded = data.join(edits, data["id_str"] == edits["post_id"], "left")
    train = coded.where("split = 'train'").select("text", "slabel", F.coalesce("hand_label", "slabel").alias("corrected"))
    test = coded.where("split = 'test' and hand_label is not null").select("text", "hand_label")
    size = train.agg(F.count(F.lit(1)), F.count_if(~F.col("corrected").eqNullSafe(F.col("slabel")))).first()
    rows = []
    for name, label, corrections in (("weak", "slabel", 0), ("corrected", "corrected", size[1])):
        model = sb.fit_subject(train, label)
        path = f"{root}/models/subject_{name}"
        model.write().overwrite().save(path)
        rg.record_run(spark, f"{root}/model_info", f"subject_{name}", path)
        n, right = sb.score(model, test).agg(F.count(F.lit(1)), F.count_if(F.col("ai_label") == F.col("hand_label"))).first()
        rows.append((name, size[0], corrections, n, right / n if n else None))
    return spark.createDataFrame(rows, "labels string, train_rows long, corrections long, n long, accuracy double")


def subject_scores(spark: SparkSession, data_dir: str, topic: str, root: str, sizes: dict | None = None) -> DataFrame:
    """A feed's bronze rows as a stream with ``ai_prob``, by the model saved under ``root``, trained if there is none."""
    model = rg.saved_model(spark, root, "subject", lambda: _subject_model(spark, data_dir, root, sizes)[2])
    bronze = sj.post_stream(post_messages_stream(spark, data_dir), topic).select(*Q.po.BRONZE_COLS)
    return sb.score(model, bronze).drop("ai_label")


def subject_stream_score(spark: SparkSession, data_dir: str, topic: str = "mixed_posts", trigger: str | None = None,
                         available_now: bool = True, sizes: dict | None = None, root: str | None = None) -> DataFrame:
    """Add the subject probability to every streamed post and append each batch once."""
    root = run_folder(spark, "subject-stream", root)
    scored = subject_scores(spark, data_dir, topic, root, sizes)
    sj.finish(sj.idempotent_append(scored, f"{root}/ai_tweets", f"{root}/checkpoint", trigger, available_now))
    return spark.read.parquet(f"{root}/ai_tweets").drop("batch_id")


def ai_posts_page(spark: SparkSession, data_dir: str, topic: str = "mixed_posts", page: int = 1,
                  sizes: dict | None = None, root: str | None = None) -> DataFrame:
    """One page (50 rows) of scored posts with ai_prob above 0.5, most likely first, with the total."""
    table = subject_stream_score(spark, data_dir, topic, sizes=sizes, root=root).where(F.col("ai_prob") > 0.5)
    total = table.count()
    first = (page - 1) * 50
    order = [F.col("ai_prob").desc(), F.col("id_str").desc(), F.col("text")]
    top = table.orderBy(*order).limit(first + 50)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.where(F.col("position") > first).select(
        "position", "id_str", "created_at", "text", "ai_prob", F.lit(total).cast("long").alias("total")
    )


# ---------------------------------------------------------------------------
# Topic model
# ---------------------------------------------------------------------------


def _topic_model(spark: SparkSession, data_dir: str, root: str):
    lex = Q.lexicon(spark, data_dir)
    docs = tp.with_terms(Q.articles(spark, data_dir, keep=Q.MESSAGE_KEYS), lex, Q.MESSAGE_KEYS)
    model = tp.fit_topics(docs)
    if model is None:
        return None, None
    path = f"{root}/models/topics"
    model.write().overwrite().save(path)
    tp.vocabulary_table(spark, model).write.mode("overwrite").parquet(f"{path}_vocabulary")
    rg.record_run(spark, f"{root}/model_info", "topics", path)
    return model, path


def topic_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the headline topic model, store it with its vocabulary and publish each topic's top words."""
    root = run_folder(spark, "topics")
    model, path = _topic_model(spark, data_dir, root)
    if model is None:
        return spark.createDataFrame([], "topic int, words array<string>")
    vocab = spark.read.parquet(f"{path}_vocabulary")
    tp.describe(model, vocab).write.mode("overwrite").parquet(f"{root}/topics")
    return spark.read.parquet(f"{root}/topics").orderBy("topic")


def topic_stream_score(spark: SparkSession, data_dir: str, trigger: str = "60 seconds",
                       available_now: bool = True, root: str | None = None) -> DataFrame:
    """Give every streamed article the index of its largest topic weight."""
    root = run_folder(spark, "topic-stream", root)
    model = rg.saved_model(spark, root, "topics", lambda: _topic_model(spark, data_dir, root)[1])
    if model is None:
        return spark.createDataFrame([], ", ".join(
            [f"{f.name} {f.dataType.simpleString()}" for f in ar.ARTICLE_SCHEMA.fields]) + ", topic_predict int")
    lex = Q.lexicon(spark, data_dir)
    stream = ar.parse_articles(article_messages_stream(spark, data_dir), keep=Q.MESSAGE_KEYS)

    def scored(batch: DataFrame) -> DataFrame:
        return tp.predict_topic(model, tp.with_terms(batch, lex, Q.MESSAGE_KEYS)).select(*ar.ARTICLE_FIELDS, "topic_predict")

    sj.finish(sj.idempotent_append(stream, f"{root}/model_result", f"{root}/checkpoint", trigger, available_now, scored))
    return spark.read.parquet(f"{root}/model_result").drop("batch_id")


def model_run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the unigram sentiment and topic models and return their run records."""
    root = run_folder(spark, "model-runs")
    _sentiment_train(spark, data_dir, (1,), 65536, "sentiment_unigram", root)
    _topic_model(spark, data_dir, root)
    return rg.runs(spark, f"{root}/model_info")


# ---------------------------------------------------------------------------
# Clustering and projection
# ---------------------------------------------------------------------------


def _features(spark: SparkSession, data_dir: str):
    lex = Q.lexicon(spark, data_dir)
    docs = Q.dataset(spark, data_dir)
    feats, vocab = fe.tfidf_features(docs, lex, ["hash", "id_str"], max_features=4096)
    return docs, lex, feats.persist(), vocab


def text_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two k-means clusters of the dataset's TF-IDF vectors."""
    _, _, feats, _ = _features(spark, data_dir)
    return cl.kmeans_clusters(feats).select("id_str", "cluster")


def cluster_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten terms with the largest mean weight in each text cluster."""
    docs, lex, feats, _ = _features(spark, data_dir)
    clusters = cl.kmeans_clusters(feats).select("hash", "cluster")
    weights = fe.tfidf(docs, lex, ["hash"], max_features=4096)
    return cl.cluster_top_terms(weights, clusters, "hash", 10)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dataset texts projected on their first two principal axes, centred."""
    _, _, feats, _ = _features(spark, data_dir)
    return cl.pca_projection(feats).select("id_str", "x", "y")


# ---------------------------------------------------------------------------
# External model
# ---------------------------------------------------------------------------


def external_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every post with a user-supplied pickled model, loaded once per worker."""
    from pyspark import cloudpickle

    root = run_folder(spark, "external-model")
    positive = Q.keyword_lists(spark, data_dir).where(F.col("list_name") == "positive").select("phrase")
    phrases = [r[0] for r in bounded_rows(positive, "keyword list")]
    path = f"{root}/phrase_model.pkl"
    spark.createDataFrame([(bytearray(cloudpickle.dumps(ex.PhraseModel(phrases))),)], "b binary") \
        .coalesce(1).write.mode("overwrite").parquet(f"{root}/model")
    blob = spark.read.parquet(f"{root}/model").first()[0]
    loader = ex.loader_from_bytes(bytes(blob), path)
    scored = ex.score_with_model(Q.bronze(spark, data_dir).select("id_str", "text"), loader)
    return scored



# ---------------------------------------------------------------------------
# Copies, exports and publishing
# ---------------------------------------------------------------------------

DERBY_DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def database_table_copy(spark: SparkSession, data_dir: str, topic: str = "mixed_posts",
                        url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Copy bronze posts to a database table (replace), append them again, and read back by query.

    Without ``url`` an embedded in-memory database is used, which only the
    Spark driver's own process can see (good for local runs and tests).
    """
    root = run_folder(spark, "db-copy")
    url = url or f"jdbc:derby:memory:{root.rsplit('/', 1)[-1].replace('-', '_')};create=true"
    props = properties or DERBY_DRIVER
    cols = ["id_str", "created_at", "source", "text", "hash"]
    rows = Q.bronze(spark, data_dir, topic).select(*cols)
    types = {"createTableColumnTypes": "id_str VARCHAR(64), created_at VARCHAR(64), hash VARCHAR(64)"}
    tb.write_jdbc(rows, url, "all_posts", "replace", {**props, **types})
    try:
        tb.write_jdbc(rows, url, "all_posts", "fail", props)
        raise AssertionError("mode fail must not write to an existing table")
    except AssertionError:
        raise
    except Exception:
        pass
    keyed = 'select "id_str", "created_at", "source", "text", "hash", ' \
            'cast("id_str" as bigint) as "k" from all_posts'
    # The database itself finds the bounds; the table is read once, in ranges.
    bounds = tb.read_jdbc(spark, url, query=f'select min("k") as "low", max("k") as "high" from ({keyed}) keyed',
                          properties=props).first()
    split_read = tb.read_jdbc(spark, url, query=keyed, partition_column="k",
                              lower=int(bounds[0] or 0), upper=int(bounds[1] or 1) + 1,
                              num_partitions=4, properties=props).drop("k")
    tb.write_parquet(split_read, f"{root}/all_posts", "replace")
    return spark.read.parquet(f"{root}/all_posts").select(*cols)


def article_jsonl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export landed articles as JSON Lines, one folder per site, and read them back."""
    root = run_folder(spark, "article-export")
    arts = ar.with_site(Q.articles(spark, data_dir))
    tb.export_jsonl(arts, f"{root}/articles", "site")
    from pyspark.sql import types as T

    schema = T.StructType([*ar.ARTICLE_SCHEMA.fields, T.StructField("site", T.StringType())])
    back = tb.read_jsonl(spark, f"{root}/articles", schema)
    return back.select("site", *ar.ARTICLE_FIELDS)


def article_topic_publish(spark: SparkSession, data_dir: str, topic: str = "news_articles") -> DataFrame:
    """Publish landed articles as JSON messages with their site name and read them back."""
    root = run_folder(spark, "article-publish")
    msgs = ar.publish_value(Q.articles(spark, data_dir), topic).withColumnRenamed("link", "key")
    tb.publish_to_files(msgs, f"{root}/topics")
    back = spark.read.schema("key string, value string, topic string").json(f"{root}/topics")
    return back.select("topic", F.col("key").alias("link"), "value")


def post_routing_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route English posts to the topics whose keyword lists they match and publish them."""
    root = run_folder(spark, "post-routing")
    routed = Q.post_routing(spark, data_dir).withColumnRenamed("id_str", "key")
    tb.publish_to_files(routed, f"{root}/topics")
    back = spark.read.schema("key string, value string, topic string").json(f"{root}/topics")
    return back.select("topic", F.col("key").alias("id_str"), "value")


def xml_dump_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every dump file to Parquet, register each as a table and query Posts with SQL."""
    root = run_folder(spark, "qa-dump")
    names = qa.register_dump(spark, read_table(spark, data_dir, "qa_dump"), root)
    return spark.sql(f"SELECT * FROM {names['Posts']}")


# ---------------------------------------------------------------------------
# Lake layers
# ---------------------------------------------------------------------------


def lake_layers(spark: SparkSession, data_dir: str, topic: str = "mixed_posts") -> DataFrame:
    """Bronze as landed, silver cleaned and enriched, gold aggregated for serving.

    Bronze is the checkpointed stream ingest; silver adds the cleaned text,
    lexicon sentiment, hashtags and links and is partitioned by post date;
    gold holds daily hashtag counts with mean polarity.  Returns gold.
    """
    root = run_folder(spark, "lake")
    bronze_df = sj.post_stream(post_messages_stream(spark, data_dir), topic).select(
        *Q.MESSAGE_KEYS, *Q.po.BRONZE_COLS)
    sj.finish(sj.append_parquet(bronze_df, f"{root}/bronze", f"{root}/checkpoint/bronze", available_now=True))
    lex = Q.lexicon(spark, data_dir)
    bronze_t = spark.read.parquet(f"{root}/bronze")
    keys = Q.MESSAGE_KEYS
    silver = nlp.lexicon_sentiment(nlp.with_clean_text(bronze_t, lex, keys=keys), lex, keys=keys)
    post_time = F.try_to_timestamp(F.substring("created_at", 5, 1000), F.lit("MMM dd HH:mm:ss Z yyyy"))
    silver = silver.select(
        "*", F.to_date(post_time).alias("day"), found_links("text").alias("links"),
        hashtags("text").alias("hashtags"),
    )
    silver.write.mode("overwrite").partitionBy("day").parquet(f"{root}/silver")
    s = spark.read.parquet(f"{root}/silver")
    gold = s.select("day", F.explode("hashtags").alias("hashtag"), "polarity").groupBy("day", "hashtag").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("polarity").alias("mean_polarity")
    )
    gold.write.mode("overwrite").parquet(f"{root}/gold/daily_hashtags")
    return spark.read.parquet(f"{root}/gold/daily_hashtags")


def hashtag_daily_surges(spark: SparkSession, data_dir: str, topic: str = "mixed_posts") -> DataFrame:
    """The twenty hashtags of each day that gained most posts over the day before, from the lake's gold table."""
    return ht.daily_surges(lake_layers(spark, data_dir, topic))
