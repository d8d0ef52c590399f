"""Activity reports: site and user activity per month, sign-up cohorts, question answering.

Monthly reports are built as one union of narrow per-source rows followed by one grouped
aggregation, instead of a chain of outer joins: one shuffle, and hot users combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.columns import hours_between, month_start, whole_calendar_months
from forumlens.operators.medians import median_of_ranges, value_ranges

_MONTHLY = ["new_users", "questions", "answers", "comments", "active_users"]


def _zeros(**values: F.Column) -> list[F.Column]:
    return [values.get(c, F.lit(0)).cast("bigint").alias(c) for c in _MONTHLY]


def site_monthly_activity(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """New users, questions, answers, comments and distinct active users per calendar month.

    Posts and comments are each scanned once: their rows are combined per (month, author)
    map-side, which gives the month's counts and, from the non-null authors, its active users.
    """
    acts = (posts.select(F.col("owner_user_id").alias("uid"), "creation_date",
                         (F.col("post_type_id") == 1).cast("int").alias("q"),
                         (F.col("post_type_id") == 2).cast("int").alias("a"), F.lit(0).alias("c"))
            .unionByName(comments.select(F.col("user_id").alias("uid"), "creation_date",
                                         F.lit(0).alias("q"), F.lit(0).alias("a"), F.lit(1).alias("c")))
            .where(F.col("creation_date").isNotNull()))
    per_author = (acts.groupBy(month_start("creation_date").alias("month"), "uid")
                  .agg(F.sum("q").alias("q"), F.sum("a").alias("a"), F.sum("c").alias("c")))
    activity = (per_author.groupBy("month")
                .agg(F.sum("q").alias("q"), F.sum("a").alias("a"), F.sum("c").alias("c"),
                     F.count("uid").alias("active")))
    signup = (users.groupBy("id").agg(F.min("creation_date").alias("ts"))
              .where(F.col("ts").isNotNull())
              .groupBy(month_start("ts").alias("month")).agg(F.count(F.lit(1)).alias("n")))
    parts = (signup.select("month", *_zeros(new_users=F.col("n")))
             .unionByName(activity.select("month", *_zeros(questions=F.col("q"), answers=F.col("a"),
                                                           comments=F.col("c"), active_users=F.col("active")))))
    monthly = parts.groupBy("month").agg(*[F.sum(c).cast("bigint").alias(c) for c in _MONTHLY])
    return monthly.where(sum((F.col(c) for c in _MONTHLY), F.lit(0)) > 0)


def user_monthly_activity(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Posts and comments per (user, calendar month); either may be 0."""
    rows = (posts.select(F.col("owner_user_id").alias("user_id"), "creation_date",
                         F.lit(1).alias("p"), F.lit(0).alias("c"))
            .unionByName(comments.select("user_id", "creation_date", F.lit(0).alias("p"), F.lit(1).alias("c")))
            .where(F.col("user_id").isNotNull() & F.col("creation_date").isNotNull()))
    return (rows.groupBy("user_id", month_start("creation_date").alias("month"))
            .agg(F.sum("p").cast("bigint").alias("posts"), F.sum("c").cast("bigint").alias("comments")))


def signup_cohort_retention(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per sign-up month cohort and months after sign-up: cohort size, active users, retention.

    Activity is reduced to distinct (user, month) pairs before joining the one-row-per-user
    cohort table, so the join has no hot key.
    """
    cohort = (users.groupBy("id").agg(F.min("creation_date").alias("signup"))
              .select(F.col("id").alias("user_id"), month_start("signup").alias("cohort_month")))
    active = (posts.select(F.col("owner_user_id").alias("user_id"), "creation_date")
              .unionByName(comments.select("user_id", "creation_date"))
              .where(F.col("user_id").isNotNull() & F.col("creation_date").isNotNull())
              .select("user_id", month_start("creation_date").alias("month")).distinct())
    joined = active.join(cohort, "user_id")
    counts = (joined.groupBy("cohort_month", whole_calendar_months("month", "cohort_month").alias("months_after"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "months_after", "cohort_size", "active_users",
                    (F.col("active_users") / F.col("cohort_size")).alias("retention")))


def question_answer_summary(posts: DataFrame) -> DataFrame:
    """Per question: answers, first answer time and hours until it."""
    questions = (posts.where(F.col("post_type_id") == 1)
                 .select(F.col("id").alias("question_id"), F.col("creation_date").alias("asked"))
                 .dropDuplicates(["question_id"]))
    answers = (posts.where((F.col("post_type_id") == 2) & F.col("parent_id").isNotNull())
               .groupBy(F.col("parent_id").alias("question_id"))
               .agg(F.count(F.lit(1)).alias("answers"), F.min("creation_date").alias("first_answer_at")))
    joined = questions.join(answers, "question_id", "left")
    return joined.select("question_id", F.coalesce("answers", F.lit(0)).cast("bigint").alias("answers"),
                         "first_answer_at", hours_between("first_answer_at", "asked").alias("hours_to_first_answer"))


def post_tags(posts: DataFrame) -> DataFrame:
    """One row per (question id, tag) from the ``<a><b>`` tag text of questions."""
    tags = F.regexp_extract_all(F.col("tags"), F.lit("<([^>]+)>"), 1)
    return (posts.where((F.col("post_type_id") == 1) & F.col("tags").isNotNull())
            .select(F.col("id").alias("question_id"), F.explode(F.array_distinct(tags)).alias("tag")))


def user_tag_activity(posts: DataFrame) -> DataFrame:
    """Per user and tag: questions asked, answers given, and the summed score of those posts.

    An answer takes the tags of the question it answers. Answers are joined to the question's
    tag rows by question id; a heavily answered question is split across tasks by adaptive
    skew handling, and everything is then combined per (user, tag) map-side.
    """
    tags = post_tags(posts)
    questions = (posts.where((F.col("post_type_id") == 1) & F.col("owner_user_id").isNotNull())
                 .select(F.col("id").alias("question_id"), F.col("owner_user_id").alias("user_id"), "score",
                         F.lit(1).alias("q"), F.lit(0).alias("a")))
    answers = (posts.where((F.col("post_type_id") == 2) & F.col("owner_user_id").isNotNull()
                           & F.col("parent_id").isNotNull())
               .select(F.col("parent_id").alias("question_id"), F.col("owner_user_id").alias("user_id"), "score",
                       F.lit(0).alias("q"), F.lit(1).alias("a")))
    tagged = questions.unionByName(answers).join(tags, "question_id")
    return (tagged.groupBy("user_id", "tag")
            .agg(F.sum("q").cast("bigint").alias("questions"), F.sum("a").cast("bigint").alias("answers"),
                 F.sum("score").cast("bigint").alias("score")))


def comment_thread_summary(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per commented post: comments, distinct commenters, and the comments its owner wrote.

    Comments are first reduced to one row per (post, author), so a post with a huge thread or
    a prolific commenter costs one row per pair before the join to the post owners.
    """
    per_author = comments.groupBy("post_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    owners = posts.select(F.col("id").alias("post_id"), "owner_user_id").dropDuplicates(["post_id"])
    joined = per_author.join(owners, "post_id")
    summary = joined.groupBy("post_id").agg(
        F.sum("n").cast("bigint").alias("comments"),
        F.count("user_id").cast("bigint").alias("commenters"),
        F.coalesce(F.sum(F.when(F.col("user_id") == F.col("owner_user_id"), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("owner_comments"))
    return summary.withColumn("owner_share", F.col("owner_comments") / F.col("comments"))


def top_answer_share(posts: DataFrame) -> DataFrame:
    """Per answered question: answers, the top answer (highest score; ties to the earlier answer,
    an answer without a time counting as latest, then the smaller id), its score, and its share
    of the question's positive answer score (null when no answer scored above zero).

    ``max_by`` over a struct key and the sums are combined map-side, so a question with a very
    large thread costs one partial row per task.
    """
    answers = posts.where((F.col("post_type_id") == 2) & F.col("parent_id").isNotNull())
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    rank_key = F.struct(F.col("score"), (-F.timestamp_diff("MICROSECOND", epoch, F.col("creation_date"))).alias("t"),
                        (-F.col("id")).alias("i"))
    per_question = answers.groupBy(F.col("parent_id").alias("question_id")).agg(
        F.count(F.lit(1)).alias("answers"),
        F.max_by(F.struct("id", "score"), rank_key).alias("top"),
        F.sum(F.when(F.col("score") > 0, F.col("score"))).alias("positive"))
    return per_question.select(
        "question_id", F.col("answers").cast("bigint"), F.col("top.id").alias("top_answer_id"),
        F.col("top.score").alias("top_score"),
        F.when(F.col("positive") > 0, F.greatest(F.col("top.score"), F.lit(0)) / F.col("positive")).alias("top_share"))


def answer_latency_by_tag(posts: DataFrame) -> DataFrame:
    """Per tag: questions, the share without an answer, and the median hours to the first answer.

    Questions and answers meet once, as one row per question, before they are spread over their tags.
    Questions where either time is missing count everywhere but in the median. Questions of a tag with
    the same hours are counted together, and all three figures come from those counts.
    """
    is_answer = (F.col("post_type_id") == 2) & F.col("parent_id").isNotNull()
    first = (posts.where(is_answer).groupBy(F.col("parent_id").alias("question_id"))
             .agg(F.min("creation_date").alias("answered"), F.lit(True).alias("has_answer")))
    tags = F.array_distinct(F.regexp_extract_all("tags", F.lit("<([^<>]+)>"), 1))
    asked = posts.where("post_type_id = 1").select(F.col("id").alias("question_id"), "creation_date", tags.alias("tags"))
    hours = F.timestamp_diff("MICROSECOND", F.col("creation_date"), F.col("answered")) / F.lit(3_600_000_000.0)
    counts = (asked.join(first, "question_id", "left").select(F.explode("tags").alias("tag"), "has_answer", hours.alias("hours"))
              .groupBy("tag", "hours").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("has_answer").isNull()).alias("unanswered")))
    ranges = value_ranges(counts, "tag", "hours")
    shares = ranges.groupBy("tag").agg(F.sum("n").alias("questions"), (F.sum("unanswered") / F.sum("n")).alias("unanswered_share"))
    return (shares.join(median_of_ranges(ranges, "tag", "hours", "n"), "tag", "left")
            .select("tag", "questions", "unanswered_share", F.col("median").alias("median_hours")))
