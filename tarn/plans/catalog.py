"""Extract links to daily grid files from fetched data server catalogue pages."""

from pyspark.sql import DataFrame, SparkSession

from tarn.functions.numbers import literal
from tarn.operators.frames import derive
from tarn.operators.links import extract_links, follow_links
from tarn.plans.gridded import GRID_VARIABLES, GRID_YEARS
from tarn.session import checkpoint
from tarn.sources.store import TEXT, OutputFolder
from tarn.sources.tables import read_table

GRID_FILE_PATTERN = r"\.nc\z"
# Link text patterns for each level below a variable's page: model, year, month, file, service.
CATALOG_LEVEL_PATTERNS = (
    "type2",
    r"^\d{4}/\z",
    r"^\d{2}/\z",
    GRID_FILE_PATTERN,
    "^/thredds/dodsC/",
)
PAGE_SUFFIX_PATTERN = r"\.html\z"
YEAR_FOLDER_PATTERN = r"/(\d{4})(?=/)"


def catalog_links(
    spark: SparkSession, data_dir: str, text_pattern: str = GRID_FILE_PATTERN
) -> DataFrame:
    """Return each page's links with matching text (grid files by default) as absolute URLs."""
    return extract_links(read_table(spark, data_dir, "catalog_pages"), text_pattern)


def catalog_data_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Traverse each archive to find the data URLs of its 1970-2019 rain and temperature grids.

    Also writes one text list of URLs per variable for use by a download tool.
    """
    pages = read_table(spark, data_dir, "catalog_pages")
    links = checkpoint(
        extract_links(pages, "|".join((*GRID_VARIABLES, *CATALOG_LEVEL_PATTERNS)))
    )
    roots = pages.filter("is_root").selectExpr(
        "url AS root_url", f"explode({literal(GRID_VARIABLES)}) AS var_name", "url"
    )
    level_filters = (
        f"link_text RLIKE {literal(pattern)}" for pattern in CATALOG_LEVEL_PATTERNS
    )
    leaf_links = follow_links(
        roots, links, ["contains(link_text, var_name)", *level_filters]
    )
    urls = derive(
        leaf_links, data_url=f"regexp_replace(url, {literal(PAGE_SUFFIX_PATTERN)}, '')"
    ).drop("url")
    years_expr = f"CAST(regexp_extract_all(data_url, {literal(YEAR_FOLDER_PATTERN)}) AS array<int>)"
    first_year_expr = f"get(filter({years_expr}, y -> y BETWEEN {GRID_YEARS[0]} AND {GRID_YEARS[1]}), 0)"
    data_links = checkpoint(
        derive(urls, data_year=first_year_expr)
        .filter("data_year IS NOT NULL")
        .distinct()
    )
    download_urls = data_links.select("var_name", "data_url").distinct()
    OutputFolder(spark, out_dir).write(
        "data_links", download_urls, TEXT, partition_by=["var_name"]
    )
    return data_links
