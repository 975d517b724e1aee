"""Class review operators: current reviews, ratings, tags, attendance, labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhead.functions.text import trim_whitespace

# Rating questions: output prefix and feature id.
FEATURES = {
    "instructor": "RateYourInstructor",
    "skill": "SkillLevelFit",
    "expectations": "MetExpectations",
    "location": "RateTheLocation",
}
# Questions whose scale is labelled with fixed words, and those labelled with
# the answers' own range descriptions.
FIXED_SCALE = ("instructor", "location")
DESCRIBED_SCALE = ("skill", "expectations")
FIXED_LOW, FIXED_HIGH = "Poor", "Excellent"

# Tag dimensions: output column and dimension id.
TAG_DIMENSIONS = {"pros": "Pros", "cons": "Cons", "why_attend": "WhyAttend"}
TAG_SEPARATOR = "; "

APPROVED = "APPROVED"
CANCELLED_STATUS = 4
SEATED = 1
COMPLETED = 1

REVIEW_COLUMNS = ("sku_review_id", "product", "sku", "review_title", "review_text",
                  "review_pre_class_additional_info_text", "review_class_change_suggestion_text",
                  "review_rating_nbr", "product_recommended_flag",
                  "review_class_instructor_feedback_text", "review_deep_linked_url",
                  "moderation_status_desc", "submitted_datetime", "last_modified_datetime", "tags")


def normalized_status(column: str | Column = "moderation_status_desc") -> Column:
    c = F.col(column) if isinstance(column, str) else column
    return F.upper(trim_whitespace(c))


def current_reviews(deliveries: DataFrame) -> DataFrame:
    """Latest delivery of each review id, with its status trimmed and upper-cased.

    ``max`` over a struct led by ``last_modified_datetime`` picks the newest
    delivery (remaining fields break ties deterministically) and aggregates
    partially before the shuffle, so a review delivered many times costs one
    row per map task.
    """
    rest = [c for c in REVIEW_COLUMNS if c not in ("sku_review_id", "last_modified_datetime")]
    latest = F.max(F.struct(F.col("last_modified_datetime"), *[F.col(c) for c in rest]))
    return (deliveries.groupBy("sku_review_id").agg(latest.alias("_r"))
            .select("sku_review_id", *[F.col(f"_r.{c}").alias(c) for c in REVIEW_COLUMNS[1:]])
            .withColumn("moderation_status_desc", normalized_status()))


def recommended_text(column: str | Column = "product_recommended_flag") -> Column:
    """'True' for 1, 'False' for 0, null otherwise."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c == 1, F.lit("True")).when(c == 0, F.lit("False"))


def _fixed_label(max_range: Column) -> Column:
    return F.concat(F.lit(f"{FIXED_LOW}(1)-{FIXED_HIGH}("), max_range.cast("string"), F.lit(")"))


def _described_label(low: Column, high: Column, max_range: Column) -> Column:
    return F.concat(low, F.lit("(1)-"), high, F.lit("("), max_range.cast("string"), F.lit(")"))


def feature_scores(ratings: DataFrame) -> DataFrame:
    """Mean answer and scale label of each rating question, per review.

    One conditional aggregation over one scan of the ratings gives all eight
    columns.  Labels are built from separate minima and maxima (they may come
    from different rows); any null part makes the label null.
    """
    aggs = []
    for name, feature in FEATURES.items():
        is_f = F.col("feature_id") == feature
        aggs.append(F.avg(F.when(is_f, F.col("rating"))).cast("double").alias(f"{name}_rating"))
        aggs.append(F.max(F.when(is_f, F.col("rating_range"))).alias(f"_{name}_range"))
        if name in DESCRIBED_SCALE:
            aggs.append(F.min(F.when(is_f, F.col("low_range_desc"))).alias(f"_{name}_low"))
            aggs.append(F.max(F.when(is_f, F.col("high_range_desc"))).alias(f"_{name}_high"))
    grouped = ratings.groupBy("sku_review_id").agg(*aggs)
    cols = [F.col("sku_review_id")]
    for name in FEATURES:
        cols.append(F.col(f"{name}_rating"))
        if name in FIXED_SCALE:
            label = _fixed_label(F.col(f"_{name}_range"))
        else:
            label = _described_label(F.col(f"_{name}_low"), F.col(f"_{name}_high"),
                                     F.col(f"_{name}_range"))
        cols.append(label.alias(f"{name}_rating_range"))
    return grouped.select(*cols)


def feature_ratings(ratings: DataFrame) -> DataFrame:
    """Mean answer per review to each rating question (null when unanswered)."""
    scores = feature_scores(ratings)
    return scores.select("sku_review_id", *[f"{n}_rating" for n in FEATURES])


def scale_labels(ratings: DataFrame) -> DataFrame:
    """Readable scale label of each rating question per review."""
    scores = feature_scores(ratings)
    return scores.select("sku_review_id", *[f"{n}_rating_range" for n in FEATURES])


def tag_list(dimension: str, tags: str = "tags") -> Column:
    """Distinct non-null texts of one tag dimension, sorted and joined; null if none.

    Evaluated per review row with higher-order functions: no explode, no
    shuffle.
    """
    texts = F.transform(
        F.filter(F.col(tags), lambda t: (t["dimension_id"] == dimension)
                 & t["tag_text"].isNotNull()),
        lambda t: t["tag_text"])
    texts = F.array_sort(F.array_distinct(texts))
    return F.when(F.size(texts) > 0, F.array_join(texts, TAG_SEPARATOR))


def tag_lists(reviews: DataFrame) -> DataFrame:
    """Pros, cons and reasons for attending of each review, each joined into one text."""
    return reviews.select("sku_review_id",
                          *[tag_list(dim).alias(name) for name, dim in TAG_DIMENSIONS.items()])


def session_attendance(course_sessions: DataFrame, registrations: DataFrame,
                       min_year: int = 2019) -> DataFrame:
    """Distinct seated, paid registrations per course session held from ``min_year``.

    Cancelled sessions are left out, and sessions without such registrations
    give no row.  The distinct count is planned in two phases (session and
    registration first), so a very popular session is spread over many tasks.
    """
    held = (course_sessions.filter((F.year("start_datetime") >= min_year)
                                   & (F.col("session_status_id") != CANCELLED_STATUS))
            .select(F.col("sku").alias("coursesessionid")))
    seated = registrations.filter((F.col("seatstatusid") == SEATED)
                                  & (F.col("transaction_statusid") == COMPLETED))
    return (seated.join(held, "coursesessionid", "left_semi")
            .groupBy("coursesessionid")
            .agg(F.count_distinct("registrationid").alias("registration_count")))


def market_store_combo() -> Column:
    return F.coalesce(F.col("market_name"), F.col("sponsor_store_name"))


def market_size() -> Column:
    """'Small' for size 1 or any sponsoring store, else by size id."""
    size = F.col("marketsizeid")
    return (F.when((size == 1) | F.col("sponsor_store_name").isNotNull(), F.lit("Small"))
            .when(size == 4, F.lit("X-Large"))
            .when(size == 3, F.lit("Large"))
            .when(size == 2, F.lit("Medium")))


def market_labels(course_sessions: DataFrame) -> DataFrame:
    """Market label and size class of every course session."""
    return course_sessions.select("sku", market_store_combo().alias("market_store_combo"),
                                  market_size().alias("market_size"), "storenbr", "marketsizeid")


def refresh_date(as_of: dt.date | None) -> Column:
    return F.lit(as_of) if as_of is not None else F.current_date()


def approved_reviews(current: DataFrame, course_sessions: DataFrame,
                     as_of: dt.date | None = None) -> DataFrame:
    """Approved current reviews of known course sessions."""
    known = course_sessions.select("sku")
    return (current.filter(F.col("moderation_status_desc") == APPROVED)
            .join(known, "sku", "left_semi")
            .select(refresh_date(as_of).alias("refresh_date"), "sku_review_id",
                    F.col("product").alias("courseid"), F.col("sku").alias("sessionid"),
                    "review_rating_nbr",
                    recommended_text().alias("product_recommended_flag")))


DASHBOARD_COLUMNS = (
    "refresh_date", "sku_review_id", "start_date_key", "start_datetime", "courseid",
    "course_name", "sessionid", "session_name", "review_title", "review_text",
    "review_pre_class_additional_info_text", "review_class_change_suggestion_text",
    "review_rating_nbr", "product_recommended_flag", "review_class_instructor_feedback_text",
    "course_url", "program", "sponsor_store_id", "storenbr", "sponsor_store_name",
    "meeting_location_id", "meeting_location_name", "market_id", "market_name",
    "market_store_combo", "marketsizeid", "market_size", "district_id", "district_name",
    "program_type_code", "program_type_desc", "registration_count", "instructor_rating",
    "instructor_rating_range", "skill_rating", "skill_rating_range", "expectations_rating",
    "expectations_rating_range", "location_rating", "location_rating_range", "pros", "cons",
    "why_attend")


def review_dashboard(current: DataFrame, course_sessions: DataFrame, ratings: DataFrame,
                     registrations: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """One wide row per approved current review of a known course session.

    Joins the course session (inner), its attendance, the review's question
    ratings with scale labels (left) and computes the tag lists in place.
    """
    reviews = (current.filter(F.col("moderation_status_desc") == APPROVED)
               .select("sku_review_id", F.col("product").alias("courseid"),
                       F.col("sku").alias("sessionid"), "review_title", "review_text",
                       "review_pre_class_additional_info_text",
                       "review_class_change_suggestion_text", "review_rating_nbr",
                       recommended_text().alias("product_recommended_flag"),
                       "review_class_instructor_feedback_text",
                       F.col("review_deep_linked_url").alias("course_url"),
                       *[tag_list(dim).alias(name) for name, dim in TAG_DIMENSIONS.items()]))
    courses = course_sessions.select(
        F.col("sku").alias("sessionid"), "start_date_key", "start_datetime",
        F.col("product_name").alias("course_name"), F.col("sku_name").alias("session_name"),
        F.col("program_name").alias("program"), "sponsor_store_id", "storenbr",
        "sponsor_store_name", "meeting_location_id", "meeting_location_name", "market_id",
        "market_name", market_store_combo().alias("market_store_combo"), "marketsizeid",
        market_size().alias("market_size"), "district_id", "district_name",
        "program_type_code", "program_type_desc")
    attendance = session_attendance(course_sessions, registrations).withColumnRenamed(
        "coursesessionid", "sessionid")
    joined = (reviews.join(courses, "sessionid")
              .join(attendance, "sessionid", "left")
              .join(feature_scores(ratings), "sku_review_id", "left")
              .withColumn("refresh_date", refresh_date(as_of)))
    return joined.select(*DASHBOARD_COLUMNS)


def course_rating_summary(current: DataFrame, course_sessions: DataFrame,
                          ratings: DataFrame) -> DataFrame:
    """Per course: approved reviews, mean stars, recommendation share, mean instructor rating.

    The recommendation share is over reviews that answered the question;
    each review's instructor rating (a per-review mean) weighs once.
    """
    approved = approved_reviews(current, course_sessions)
    instructor = feature_ratings(ratings).select("sku_review_id", "instructor_rating")
    j = approved.join(instructor, "sku_review_id", "left")
    flag = F.col("product_recommended_flag")
    return (j.groupBy("courseid")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg("review_rating_nbr").cast("double").alias("avg_rating"),
                 F.try_divide(F.count(F.when(flag == "True", F.lit(1))).cast("double"),
                              F.count(flag)).alias("recommend_share"),
                 F.avg("instructor_rating").alias("avg_instructor_rating")))


def instructor_rating_trend(current: DataFrame, course_sessions: DataFrame,
                            ratings: DataFrame) -> DataFrame:
    """Mean instructor rating of approved reviews per district and session start month."""
    approved = approved_reviews(current, course_sessions).select("sku_review_id", "sessionid")
    instructor = (feature_ratings(ratings).select("sku_review_id", "instructor_rating")
                  .filter(F.col("instructor_rating").isNotNull()))
    courses = course_sessions.select(F.col("sku").alias("sessionid"), "district_id",
                                     F.trunc(F.to_date("start_datetime"), "month").alias("month"))
    j = approved.join(instructor, "sku_review_id").join(courses, "sessionid")
    return (j.groupBy("district_id", "month")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg("instructor_rating").alias("avg_instructor_rating")))


def market_attendance_yearly(course_sessions: DataFrame, registrations: DataFrame,
                             min_year: int = 2019) -> DataFrame:
    """Held course sessions and seated paid registrations per market label and year."""
    held = (course_sessions.filter((F.year("start_datetime") >= min_year)
                                   & (F.col("session_status_id") != CANCELLED_STATUS))
            .select("sku", market_store_combo().alias("market_store_combo"),
                    F.year("start_datetime").alias("year")))
    attendance = session_attendance(course_sessions, registrations, min_year)
    j = held.join(attendance, held["sku"] == attendance["coursesessionid"], "left")
    return (j.groupBy("market_store_combo", "year")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum(F.coalesce("registration_count", F.lit(0))).cast("bigint")
                 .alias("registrations")))
