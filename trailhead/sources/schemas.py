"""Declared schemas of the source tables.

Reading with a declared schema (rather than trusting each file's footer)
makes a delivery with a renamed or retyped column fail loudly at the scan,
and lets Spark prune columns before opening any file.  Timestamps carry no
zone (``TIMESTAMP_NTZ``); money is ``DECIMAL(12,2)``; ``*_date_key`` is a
``yyyyMMdd`` integer.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


HIT_DATA = _schema(
    ("visitor_id", StringType()), ("post_evar43", StringType()),
    ("date_time", TimestampNTZType()), ("date_key", IntegerType()),
    ("exclude_hit", IntegerType()), ("hit_source", IntegerType()), ("page_url", StringType()))

CLICKSTREAM_SESSION = _schema(
    ("session_key", LongType()), ("visitor_key", LongType()),
    ("session_start_datetime", TimestampNTZType()), ("session_start_date", DateType()),
    ("session_start_date_key", IntegerType()), ("device_type", StringType()),
    ("session_bot_flag", IntegerType()), ("exit_page_key", LongType()))

SESSION_PAGEVIEW = _schema(
    ("visitor_key", LongType()), ("session_key", LongType()),
    ("clickstream_visit_page_num", IntegerType()), ("page_name_key", LongType()),
    ("page_name", StringType()), ("page_url", StringType()), ("page_template", StringType()),
    ("previous_page_name", StringType()), ("previous_page_name_key", LongType()),
    ("search_page_num", IntegerType()), ("product", StringType()), ("product_list", StringType()),
    ("session_start_date_key", IntegerType()), ("session_pageview_date_key", IntegerType()),
    ("session_pageview_date", DateType()), ("session_pageview_datetime", TimestampNTZType()))

SESSION_SEARCH = _schema(
    ("session_key", LongType()), ("session_search_date_key", IntegerType()),
    ("session_search_date", DateType()), ("clickstream_visit_page_num", IntegerType()),
    ("page_name_key", LongType()), ("page_name", StringType()), ("page_template", StringType()),
    ("page_url", StringType()), ("breadcrumb", StringType()), ("search_page_num", IntegerType()),
    ("navigation_search_term", StringType()), ("navigation_category_type", StringType()),
    ("search_refinement_type", StringType()), ("search_sort_type", StringType()),
    ("device_type", StringType()), ("user_search_results_returned_count", IntegerType()),
    ("user_search_term", StringType()), ("same_top_rows_flag", IntegerType()),
    ("first_slot_first_row_flag", IntegerType()), ("second_slot_first_row_flag", IntegerType()),
    ("third_slot_first_row_flag", IntegerType()), ("fourth_slot_second_row_flag", IntegerType()),
    ("fifth_slot_second_row_flag", IntegerType()), ("sixth_slot_second_row_flag", IntegerType()))

SESSION_LINK_CLICK = _schema(
    ("visitor_key", LongType()), ("session_key", LongType()),
    ("session_link_click_name", StringType()), ("product_list", StringType()),
    ("session_link_click_date_key", IntegerType()),
    ("session_link_click_datetime", TimestampNTZType()))

DIGITAL_DEMAND = _schema(
    ("order_id", LongType()), ("visitor_key", LongType()), ("session_key", LongType()),
    ("order_date_key", IntegerType()), ("order_datetime", TimestampNTZType()),
    ("product", StringType()), ("enterprise_demand_net_amt", MONEY),
    ("customer_demand_cogs_amt", MONEY), ("customer_demand_line_qty", IntegerType()))

SKU_PRICE = _schema(
    ("sku", LongType()), ("product", StringType()), ("sku_status_desc", StringType()),
    ("current_corp_price", MONEY), ("eff_start_datetime", TimestampNTZType()),
    ("eff_end_datetime", TimestampNTZType()))

FISCAL_CALENDAR = _schema(
    ("date_key", IntegerType()), ("calendar_date", DateType()), ("fiscal_year", IntegerType()),
    ("fiscal_quarter", IntegerType()), ("fiscal_month", IntegerType()),
    ("fiscal_week", IntegerType()))

COURSE_SESSION = _schema(
    ("sku", LongType()), ("product", StringType()), ("product_name", StringType()),
    ("sku_name", StringType()), ("program_name", StringType()), ("start_date_key", IntegerType()),
    ("start_datetime", TimestampNTZType()), ("session_status_id", IntegerType()),
    ("sponsor_store_id", IntegerType()), ("sponsor_store_name", StringType()),
    ("storenbr", IntegerType()), ("meeting_location_id", IntegerType()),
    ("meeting_location_name", StringType()), ("market_id", IntegerType()),
    ("market_name", StringType()), ("marketsizeid", IntegerType()), ("district_id", IntegerType()),
    ("district_name", StringType()), ("program_type_code", StringType()),
    ("program_type_desc", StringType()))

REVIEW_TAG = StructType([StructField("dimension_id", StringType(), True),
                         StructField("tag_text", StringType(), True)])

SKU_REVIEW = _schema(
    ("sku_review_id", LongType()), ("product", StringType()), ("sku", LongType()),
    ("review_title", StringType()), ("review_text", StringType()),
    ("review_pre_class_additional_info_text", StringType()),
    ("review_class_change_suggestion_text", StringType()), ("review_rating_nbr", IntegerType()),
    ("product_recommended_flag", IntegerType()),
    ("review_class_instructor_feedback_text", StringType()),
    ("review_deep_linked_url", StringType()), ("moderation_status_desc", StringType()),
    ("submitted_datetime", TimestampNTZType()), ("last_modified_datetime", TimestampNTZType()),
    ("tags", ArrayType(REVIEW_TAG, True)))

SKU_REVIEW_FEATURE_RATING = _schema(
    ("sku_review_id", LongType()), ("feature_id", StringType()), ("rating", IntegerType()),
    ("rating_range", IntegerType()), ("low_range_desc", StringType()),
    ("high_range_desc", StringType()))

REGISTRATION = _schema(
    ("registrationid", LongType()), ("coursesessionid", LongType()),
    ("registrationtransactionid", LongType()), ("seatstatusid", IntegerType()),
    ("transaction_statusid", IntegerType()))

SCHEMAS: dict[str, StructType] = {
    "hit_data": HIT_DATA,
    "clickstream_session": CLICKSTREAM_SESSION,
    "session_pageview": SESSION_PAGEVIEW,
    "session_search": SESSION_SEARCH,
    "session_link_click": SESSION_LINK_CLICK,
    "digital_demand": DIGITAL_DEMAND,
    "sku_price": SKU_PRICE,
    "fiscal_calendar": FISCAL_CALENDAR,
    "course_session": COURSE_SESSION,
    "sku_review": SKU_REVIEW,
    "sku_review_feature_rating": SKU_REVIEW_FEATURE_RATING,
    "registration": REGISTRATION,
}
