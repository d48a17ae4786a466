"""Declared schemas and a loader for the analytics tables.

Every job reads its inputs with declared column types rather than inferring
them, so a drifted file fails loudly at the scan instead of deep in a plan.
Parquet files are read with the declared schema, which also lets Spark prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared column types of each table, in table order.
TABLE_SCHEMAS: dict[str, str] = {
    "flight_delays": "date string, delay int, distance int, origin string, destination string",
    "airport_codes": "city string, state string, country string, iata string, "
                     "latitude double, longitude double",
    "movie_users": "user_id bigint, age int, gender string, occupation string, zip_code string",
    "movie_titles": "movie_id bigint, title string, release_date string, "
                    "video_release_date string, url string, genre_flags array<int>",
    "movie_ratings": "user_id bigint, movie_id bigint, rating int, epoch_s bigint",
    "outlet_sales": "item_identifier string, item_weight double, item_fat_content string, "
                    "item_visibility double, item_type string, item_mrp double, "
                    "outlet_identifier string, outlet_establishment_year int, "
                    "outlet_size string, outlet_location_type string, outlet_type string, "
                    "item_outlet_sales double",
    "server_logs": "file_name string, line_no bigint, line string",
    "employees": "emp_no bigint, birth_date date, first_name string, last_name string, "
                 "gender string, hire_date date",
    "dept_history": "emp_no bigint, dept_no string, from_date date, to_date date",
    "makerspaces": "submitted_at timestamp_ntz, space_name string, town string, "
                   "postcode string, members int, founded_year int, website string, notes string",
    "postcode_regions": "prefix string, region string, line_no bigint",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, "
              "o_totalprice double, o_orderdate timestamp_ntz, o_orderpriority string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
                "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
                "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, "
                "c_mktsegment string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
              "value double, props string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

PAGE_FEATURE_COLUMNS = [
    "avglinksize", "commonlinkratio_1", "commonlinkratio_2", "commonlinkratio_3",
    "commonlinkratio_4", "compression_ratio", "embed_ratio", "framebased",
    "frame_tag_ratio", "has_domain_link", "html_ratio", "image_ratio", "is_news",
    "lengthy_link_domain", "linkwordscore", "news_front_page",
    "non_markup_alphanum_characters", "number_of_links", "numwords_in_url",
    "parametrized_link_ratio", "spelling_errors_ratio",
]

TABLE_SCHEMAS["page_features"] = (
    "url string, urlid bigint, boilerplate string, alchemy_category string, "
    "alchemy_category_score string, "
    + ", ".join(f"{c} string" for c in PAGE_FEATURE_COLUMNS)
    + ", label int"
)


def table_schema(name: str) -> T.StructType:
    """The declared schema of a table as a ``StructType``."""
    return T._parse_datatype_string(TABLE_SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from the folder ``root`` with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(table_schema(name))
    return reader.parquet(table_path(root, name))
