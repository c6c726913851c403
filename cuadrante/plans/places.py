"""Where incidents will be: forecasts over a grid of the city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadrante.operators import models as MD
from cuadrante.operators.features import usable
from cuadrante.operators.spatial import cell_months, grid_cells
from cuadrante.session import cut_lineage
from cuadrante.sources.tables import load_table

CELL_FEATURES = ["hace_1", "hace_2", "hace_3", "hace_12", "media_12", "vecinas_1"]
FIRST, TEST_START = "2016-01-01", "2024-01-01"


def hotspot_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected incidents of every grid cell in each month from January 2024 to
    the first one without data, ranked within the month.  A linear model, fitted
    on the months before 2024, sees only earlier months' counts of the cell and
    of its neighbours."""
    past = F.col("fecha_hecho") < F.lit(TEST_START).cast("date")
    rows = usable(load_table(spark, data_dir, "carpetas")).filter(F.col("fecha_hecho") >= F.lit(FIRST).cast("date"))
    cells = cut_lineage(cell_months(grid_cells(rows, past), "fecha_hecho", FIRST, past))
    model = MD.fit_regressor(cells.filter(F.col("mes") < F.lit(TEST_START).cast("date")).na.drop(), CELL_FEATURES, "real", "lineal")
    scored = MD.predict(model, cells.filter(F.col("mes") >= F.lit(TEST_START).cast("date")).fillna(0, CELL_FEATURES)).withColumn("pronostico", F.greatest("prediccion", F.lit(0.0)))
    place = F.row_number().over(Window.partitionBy("mes").orderBy(F.desc("pronostico"), "lat_bin", "lon_bin"))
    return scored.select("mes", "lat_bin", "lon_bin", "real", "pronostico", place.alias("rango"))
