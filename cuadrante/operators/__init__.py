"""DataFrame -> DataFrame building blocks.

Modules: ``profile`` (data quality), ``ranking`` (top-k, Pareto),
``explore`` (trends and seasonality), ``joins`` (dimension joins),
``series`` (daily series and windows), ``features`` (scaling, encodings,
splits), ``spatial`` (grids), ``diagnostics`` (decomposition, ACF, PACF),
``metrics`` (evaluation), ``models`` (MLlib fits), ``forecast``
(recursive and seasonal forecasts).
"""
