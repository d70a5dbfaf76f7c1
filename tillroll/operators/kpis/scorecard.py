"""The common scorecard schema for the eight KPIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps each KPI number to its scope (None if the rows have their own scope column) and its
# dashboard labels for dimension, type and frequency.
KPI_LABELS = {
    1: ("store", "Productividad de tienda", "Resultado", "Semanal"),
    2: ("store", "Productividad de tienda", "Resultado", "Mensual"),
    3: ("store", "Experiencia del cliente", "Resultado", "Diario"),
    4: ("chain", "Experiencia del cliente", "Leading", "Mensual"),
    5: ("vendor", "Desempeño de proveedor", "Compuesto", "Trimestral"),
    6: ("store", "Productividad de tienda", "Leading", "Semanal"),
    7: (None, "Experiencia del cliente", "Resultado", "Semanal"),
    8: ("category", "Desempeño de proveedor", "Compuesto", "Mensual"),
}
_GRAINS = {
    "Diario": "day",
    "Semanal": "week",
    "Mensual": "month",
    "Trimestral": "quarter",
}
KPI_GRAINS = {
    kpi_number: _GRAINS[labels[-1]] for kpi_number, labels in KPI_LABELS.items()
}
_SCOPE_ID_COLUMNS = {
    "store": "store_id",
    "vendor": "vendor_id",
    "category": "category",
    None: "scope_id",
}


def to_scorecard_rows(kpi_number: int, kpi: DataFrame) -> DataFrame:
    """Project the given KPI's rows onto the scorecard schema."""
    scope, dimension, kpi_type, frequency = KPI_LABELS[kpi_number]
    scope_id = (
        F.lit(None).cast("string")
        if scope == "chain"
        else F.col(_SCOPE_ID_COLUMNS[scope])
    )
    return kpi.select(
        F.lit(kpi_number).alias("kpi_no"),
        (F.lit(scope) if scope else F.col("scope")).alias("scope"),
        scope_id.alias("scope_id"),
        "period_start",
        "kpi_value",
        "target_status",
        "data_alert",
        F.lit(dimension).alias("kpi_dimension"),
        F.lit(kpi_type).alias("kpi_type"),
        F.lit(frequency).alias("frequency"),
    )
