"""What drives the debate: influential accounts, rising terms, copied wording, and the effect of headlines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinion_pulse.config import DAILY_KEYWORDS, SENTIMENT_CLASSES
from opinion_pulse.functions.text import clean_text, keyword_hits
from opinion_pulse.operators import posts as P
from opinion_pulse.operators import records
from opinion_pulse.operators.influence import page_rank
from opinion_pulse.operators.sentiment_model import Scorer
from opinion_pulse.plans.headlines import headline_sightings
from opinion_pulse.plans.live import run_live_sentiment, trained_scorer
from opinion_pulse.plans.streams import archive_clean_posts, resume_window_stream
from opinion_pulse.session import cut_lineage, prepare, spread
from opinion_pulse.sources import read_table

#: A run of letters, combining marks and digits, with the mark of a hashtag before it.
TERM = r"(#?[\p{L}\p{M}\p{Nd}]+)"
WORD = r"([\p{L}\p{M}\p{Nd}]+)"
WHITE_SPACE = r"[\p{IsWhite_Space}\u200B]+"
HOUR = 3600
#: Words that a headline must have to count as repeated; also those it is looked up by.
LEAST_WORDS = 4
SCORES = tuple(f"p_{c}" for c in SENTIMENT_CLASSES)


def account_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's links from others, and its share of a random walk along them."""
    feed = read_table(prepare(spark), tables_dir, "post_feed").select("post_id", "author_id", "received_at", "referenced")
    posts = cut_lineage(P.latest_delivery(feed).select("post_id", "author_id", "referenced"))
    references = posts.select("author_id", F.explode("referenced.ref_id").alias("ref_id"))
    # A post that very many refer to is one row for each of their accounts.
    references = references.groupBy("author_id", "ref_id").agg(F.count("*").alias("n"))
    owners = posts.select(F.col("post_id").alias("ref_id"), F.col("author_id").alias("target"))
    links = references.join(owners, "ref_id").where(F.col("author_id") != F.col("target"))
    links = cut_lineage(links.groupBy(F.col("author_id").alias("source"), "target").agg(F.sum("n").alias("n")))
    ranked = page_rank(posts.select("author_id").distinct(), links)
    received = links.groupBy("target").agg(F.sum("n").alias("links_in"))
    return ranked.join(received, F.col("author_id") == F.col("target"), "left").select(
        "author_id", F.coalesce("links_in", F.lit(0)).alias("links_in"), "influence"
    )


def trending_terms(spark: SparkSession, tables_dir: str, top: int = 20, base_days: int = 7) -> DataFrame:
    """Per day the terms whose share of topic posts rose most against the days before."""
    feed = read_table(prepare(spark), tables_dir, "post_feed").select("post_id", "lang", "text", "created_at", "received_at", "referenced")
    latest = P.keep_originals(P.latest_delivery(feed))
    posts = P.match_rules(latest, read_table(spark, tables_dir, "feed_rules"))
    terms = F.array_distinct(F.regexp_extract_all(F.lower(clean_text(F.col("text"))), F.lit(TERM), 1))
    posts = cut_lineage(posts.select(P.post_day(posts).alias("day"), terms.alias("terms")))
    number = F.unix_date("day")

    def before(*keys: str) -> Window:
        return Window.partitionBy(*keys).orderBy(number).rangeBetween(-base_days, -1)

    # One row for each day, and for each term and day.
    days = posts.groupBy("day").agg(F.count("*").alias("day_posts")).withColumn("base_posts", F.sum("day_posts").over(before()))
    counts = posts.select("day", F.explode("terms").alias("term")).groupBy("day", "term").agg(F.count("*").alias("posts"))
    counts = counts.withColumn("base", F.coalesce(F.sum("posts").over(before("term")), F.lit(0)))
    both = counts.join(days.where("base_posts > 0"), "day")
    # Of one day all differences have the same denominator.
    rise = F.col("posts").cast("decimal(19,0)") * F.col("base_posts") - F.col("base").cast("decimal(19,0)") * F.col("day_posts")
    order = Window.partitionBy("day").orderBy(F.desc("rise"), "term")
    ranked = both.withColumn("rise", rise).where("rise > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(
        "day", "rank", "term", "posts", (F.col("posts") / F.col("day_posts")).alias("share"), (F.col("base") / F.col("base_posts")).alias("base_share")
    )


def copied_post_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wording that posts of at least two accounts share, apart from case, white space, links and mentions."""
    feed = read_table(prepare(spark), tables_dir, "post_feed").select("post_id", "author_id", "text", "created_at", "received_at", "referenced")
    wording = F.when(P.is_original(), F.trim(F.regexp_replace(F.lower(clean_text(F.col("text"))), WHITE_SPACE, " ")))
    feed = cut_lineage(spread(feed).select("post_id", "author_id", "received_at", "referenced", P.event_time().alias("at"), wording.alias("text")))
    # Most wordings occur only once. Their hashes tell which, so that just the posts with other ones are compared.
    codes = feed.where("text <> ''").select("post_id", F.xxhash64("text").alias("code"))
    repeated = codes.groupBy("code").agg(F.count("*").alias("n")).where("n > 1")
    feed = feed.join(codes.join(repeated, "code", "left_semi"), "post_id", "left_semi")
    posts = P.keep_originals(P.latest_delivery(feed)).select("author_id", "at", F.col("text").alias("wording")).where("wording <> ''")
    by_account = posts.groupBy("wording", "author_id").agg(F.count("*").alias("posts"), F.min("at").alias("first"), F.max("at").alias("last"))
    shared = by_account.groupBy("wording").agg(
        F.sum("posts").alias("posts"), F.count("*").alias("accounts"), F.min("first").alias("first_post"), F.max("last").alias("last_post")
    )
    return shared.where("accounts > 1")


def headline_sentiment_response(spark: SparkSession, tables_dir: str, hours: int = 6) -> DataFrame:
    """Per keyword, volume and mean scores of posts in each hour before and after its headlines appeared.

    No headline meets a post. An hour from a headline on covers the rest of one
    clock hour and the beginning of the next, so sums up to every second of a clock
    hour are enough, and these have at most 3,600 rows an hour.
    """
    sightings = headline_sightings(spark, tables_dir)
    seen = F.ceil(F.unix_micros("first_seen") / F.lit(1_000_000)).alias("second")
    headlines = sightings.select(F.explode(keyword_hits(F.col("title"), DAILY_KEYWORDS)).alias("keyword"), seen).groupBy("keyword", "second").agg(F.count("*").alias("n"))
    headlines = cut_lineage(headlines)
    posts = records.clean_lines(spread(read_table(spark, tables_dir, "feed_lines")))
    sums = [F.count("*").alias("posts"), *(F.sum(c).alias(c) for c in SCORES)]
    columns = ("posts", *SCORES)
    seconds = cut_lineage(posts.groupBy(F.unix_seconds("event_time").alias("second")).agg(*sums))
    seconds = seconds.select(F.floor(F.col("second") / HOUR).alias("clock"), F.pmod("second", F.lit(HOUR)).alias("at"), F.lit(1).alias("is_post"), *columns)

    # The beginning of a clock hour belongs to the hour that began in the one before.
    hour = F.explode(F.sequence(F.lit(-hours), F.lit(hours - 1))).alias("hour")
    asks = headlines.select("keyword", "n", F.floor(F.col("second") / HOUR).alias("own"), F.pmod("second", F.lit(HOUR)).alias("at"), hour)
    asks = asks.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("late")).withColumn("clock", F.col("own") + F.col("hour") + F.col("late"))
    places = asks.select("clock", "at").distinct().select("clock", "at", F.lit(0).alias("is_post"), F.lit(0).cast("long").alias("posts"), *(F.lit(0.0).alias(c) for c in SCORES))
    order = Window.partitionBy("clock").orderBy("at", "is_post")
    whole = Window.partitionBy("clock")
    summed = seconds.unionByName(places).select(
        "clock", "at", "is_post",
        *(F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(f"until_{c}") for c in columns),
        *(F.sum(c).over(whole).alias(f"all_{c}") for c in columns),
    ).where("is_post = 0")
    parts = asks.join(summed, ["clock", "at"])
    found = [F.sum(F.col("n") * F.when(F.col("late") == 1, F.col(f"until_{c}")).otherwise(F.col(f"all_{c}") - F.col(f"until_{c}"))).alias(c) for c in columns]
    totals = headlines.groupBy("keyword").agg(F.sum("n").alias("headlines"))
    means = [F.when(F.col("posts") > 0, F.col(c) / F.col("posts")).alias(c.replace("p_", "avg_")) for c in SCORES]
    return parts.groupBy("keyword", "hour").agg(*found).join(totals, "keyword").select("keyword", "hour", "headlines", "posts", *means)


def daily_view_window_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day the archived posts, those that the stream's windows counted, those still open, and those lost as late."""
    archived = cut_lineage(archive_clean_posts(spark, tables_dir).select("day", "event_time"))
    # Windows end on quarter hours; the last run has emitted those up to 15 minutes before its latest post.
    last = archived.agg(F.unix_seconds(F.max("event_time"))).first()[0]
    ends = (F.floor(F.unix_seconds("event_time") / 900) + 1) * 900
    posts = archived.groupBy("day").agg(F.count("*").alias("archived_posts"), F.count_if(ends > F.lit(last) - 900).alias("open_posts"))
    windows = resume_window_stream(spark, tables_dir).groupBy(F.to_date("window_start").alias("day")).agg(F.sum("sentiment_count").alias("window_posts"))
    both = posts.join(windows, "day", "left").withColumn("window_posts", F.coalesce("window_posts", F.lit(0)))
    lost = F.col("archived_posts") - F.col("window_posts") - F.col("open_posts")
    return both.select("day", "archived_posts", "window_posts", "open_posts", lost.alias("lost_posts"), (lost == 0).alias("consistent"))


def compare_press_and_posts(spark: SparkSession, tables_dir: str, score: Scorer | None = None) -> DataFrame:
    """Per day and keyword, the mean scores of headlines beside those of topic posts, all given by one model."""
    prepare(spark)
    score = score or trained_scorer(spark, tables_dir)
    titles = headline_sightings(spark, tables_dir).select("day", F.col("title").alias("text"))
    press = score(spread(titles)).select("day", "text", *SCORES, F.lit(True).alias("press"))
    posts = run_live_sentiment(spark, tables_dir, score).select("day", "text", *SCORES, F.lit(False).alias("press"))
    both = press.unionByName(posts).select("day", F.explode(keyword_hits(F.col("text"), DAILY_KEYWORDS)).alias("keyword"), "press", *SCORES)
    is_press = F.col("press")
    return both.groupBy("day", "keyword").agg(
        F.count_if(is_press).alias("headlines"),
        F.count_if(~is_press).alias("posts"),
        *(F.avg(F.when(is_press, F.col(c))).alias(c.replace("p_", "press_")) for c in SCORES),
        *(F.avg(F.when(~is_press, F.col(c))).alias(c.replace("p_", "post_")) for c in SCORES),
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 1)


def _word_groups(words: Column) -> Column:
    """A hash of every four words in a row, each once."""
    places = F.sequence(F.lit(0), F.size(words) - LEAST_WORDS)
    groups = F.transform(places, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(LEAST_WORDS))))
    return F.when(F.size(words) >= LEAST_WORDS, F.array_distinct(groups))


def trace_headline_echo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headlines that posts repeat word for word, with how many posts and accounts did so and since when.

    Each wording is looked up by those four of its words in a row that fewest other
    wordings have, so that common openings do not bring every post together with
    every headline. The whole wording is then looked for in the posts found.
    """
    sightings = headline_sightings(spark, tables_dir).select("outlet", "first_seen", _words(F.col("title")).alias("words"))
    wordings = sightings.where(F.size("words") >= LEAST_WORDS).groupBy("words").agg(
        F.count_distinct("outlet").alias("outlets"), F.min("first_seen").alias("first_seen")
    )
    wordings = cut_lineage(wordings.select(F.array_join("words", " ").alias("wording"), "outlets", "first_seen", _word_groups(F.col("words")).alias("groups")))
    groups = wordings.select("wording", "first_seen", F.explode("groups").alias("group"))
    shared = groups.groupBy("group").agg(F.count("*").alias("n"))
    keys = groups.join(shared, "group").groupBy("wording", "first_seen").agg(F.min(F.struct("n", "group")).alias("best"))
    keys = keys.select("wording", "first_seen", F.col("best.group").alias("group"))

    feed = read_table(spark, tables_dir, "post_feed").select("post_id", "author_id", "text", "created_at", "received_at")
    feed = spread(feed).select("post_id", "author_id", "received_at", P.event_time().alias("at"), _words(clean_text(F.col("text"))).alias("words"))
    feed = cut_lineage(feed)
    met = feed.select("post_id", "at", F.explode(_word_groups(F.col("words"))).alias("group")).join(keys, "group")
    met = met.where(F.col("at") >= F.col("first_seen")).select("post_id", "wording", "first_seen")
    # Every delivery is looked up, so a post's words move only once, to where its latest delivery is found.
    said = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("said")
    posts = P.latest_delivery(feed.select("post_id", "author_id", "received_at", "at", said)).join(met, "post_id")
    repeats = posts.where((F.col("at") >= F.col("first_seen")) & F.col("said").contains(F.concat(F.lit(" "), F.col("wording"), F.lit(" "))))
    repeats = repeats.select("post_id", "author_id", "at", "wording").distinct()
    by_account = repeats.groupBy("wording", "author_id").agg(F.count("*").alias("posts"), F.min("at").alias("first_post"))
    echo = by_account.groupBy("wording").agg(F.sum("posts").alias("posts"), F.count("*").alias("accounts"), F.min("first_post").alias("first_post"))
    return echo.join(wordings, "wording").select("wording", "outlets", "first_seen", "posts", "accounts", "first_post")
