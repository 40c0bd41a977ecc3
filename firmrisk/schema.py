"""Firm table schema, column groups and the names of the five distress models."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ID_COLUMN = "company_id"
LABEL_COLUMN = "distress"
ROW_NO_COLUMN = "row_no"

FIRM_SCHEMA = StructType(
    [
        StructField(ID_COLUMN, LongType()),
        StructField("province", StringType()),
        StructField("sales_revenue", DoubleType()),
        StructField("employees", LongType()),
        StructField("net_income", DoubleType()),
        StructField("operating_income", DoubleType()),
        StructField("max_deductible", DoubleType()),
        StructField("financial_expenses", DoubleType()),
        StructField("tax_shield", DoubleType()),
        StructField("operating_cash_flow", DoubleType()),
        StructField("current_taxes", DoubleType()),
        StructField("ateco", LongType()),
        StructField("sector", StringType()),
        StructField("alert_index", StringType()),
        StructField(LABEL_COLUMN, BooleanType()),
    ]
)

FIRM_COLUMNS = tuple(FIRM_SCHEMA.names)
AMOUNT_COLUMNS = tuple(
    field.name for field in FIRM_SCHEMA if field.dataType == DoubleType()
)
NUMERIC_COLUMNS = tuple(
    name for name in FIRM_COLUMNS if name in AMOUNT_COLUMNS or name == "employees"
)
CATEGORICAL_COLUMNS = ("province", "sector", "ateco")

# Maps source CSV headers to column names. Files may also use the column names directly.
HEADER_TO_COLUMN = {
    "Company ID": ID_COLUMN,
    "Province": "province",
    "Sales Revenue": "sales_revenue",
    "Employees": "employees",
    "Net income": "net_income",
    "Operating Income": "operating_income",
    "Maximum deductible amount": "max_deductible",
    "Total financial expenses": "financial_expenses",
    "Tax shield": "tax_shield",
    "Operating cash flow": "operating_cash_flow",
    "Current taxes": "current_taxes",
    "Ateco": "ateco",
    "sector": "sector",
    "Alert Index": "alert_index",
    "Financial distress": LABEL_COLUMN,
}

MODELS = (
    "bagged_trees",
    "boosted_deep",
    "boosted_shallow",
    "boosted_coded",
    "boosted_cat",
)
ENSEMBLE = "rank_ensemble"
