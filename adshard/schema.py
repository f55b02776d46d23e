"""Table layouts and the fixed values the maintenance jobs work with."""

from __future__ import annotations

from pyspark.sql import types as T

# Marketplace names as they are stored in the Site column.
COUPANG = "쿠팡"
WEMAKEPRICE = "위메프"
ELEVENST = "11번가"
MARKETPLACES = (COUPANG, WEMAKEPRICE, ELEVENST)

# Ad type written by the manual-keyword backfill ("manual keyword").
MANUAL_KEYWORD = "수동 키워드"

# Sheet of the campaign workbook that lists campaigns to delete ("to delete").
DELETE_SHEET = "삭제 대상"

AD_DAILY_COLUMNS = [
    "Date", "Account_Id", "Site", "Campaign", "Ad_Group", "Product_Id",
    "Brand_Name", "Product_Name", "Keyword", "Ad_Type",
    "K_Type_D1", "K_Type_D2", "K_Type_D3",
    "Impressions", "Clicks", "Cost", "Conversions", "Revenue", "Loaded_At",
]

METRIC_COLUMNS = ["Impressions", "Clicks", "Cost", "Conversions", "Revenue"]

_S, _L = T.StringType(), T.LongType()

AD_DAILY_SCHEMA = T.StructType(
    [T.StructField("Date", T.DateType())]
    + [T.StructField(c, _S) for c in AD_DAILY_COLUMNS[1:13]]
    + [T.StructField(c, _L) for c in METRIC_COLUMNS]
    + [T.StructField("Loaded_At", T.TimestampNTZType())]
)

BRAND_MAPPING_COLUMNS = ["Product_Id", "Brand_Name", "Site", "Product_Name"]
BRAND_MAPPING_SCHEMA = T.StructType([T.StructField(c, _S) for c in BRAND_MAPPING_COLUMNS])

KEYWORD_MAPPING_COLUMNS = ["KeyWord", "Depth_1", "Depth_2", "Depth_3"]

REPORT_LINE_COLUMNS = [
    "file_id", "line_no", "file_name", "account_id", "report_day", "campaign_name",
    "ad_group", "keyword", "product_id", "ad_type",
    "impressions", "clicks", "cost", "conversions", "revenue",
]
REPORT_LINES_SCHEMA = T.StructType(
    [T.StructField("file_id", _L), T.StructField("line_no", _L)]
    + [T.StructField(c, _S) for c in REPORT_LINE_COLUMNS[2:]]
)

# Header of a raw tab-separated keyword report, in file order:
# day, campaign name, ad group, keyword, product number, impressions, clicks,
# ad cost, conversions, conversion revenue.
REPORT_TSV_HEADER = ["날짜", "캠페인명", "광고그룹", "키워드", "상품번호", "노출수", "클릭수", "광고비", "전환수", "전환매출"]
# The same cells under the names used by typed report lines.
REPORT_TSV_FIELDS = [
    "report_day", "campaign_name", "ad_group", "keyword", "product_id",
    "impressions", "clicks", "cost", "conversions", "revenue",
]

# Header of a product-information sheet: product number, product name, brand, site.
PRODUCT_SHEET_HEADER = ["상품번호", "상품명", "브랜드", "사이트"]
# Header of the campaign delete workbook: campaign.
DELETE_SHEET_HEADER = ["캠페인"]
