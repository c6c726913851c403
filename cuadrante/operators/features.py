"""Feature engineering for incident rows: scaling, binning, encodings,
seeded splits and the model feature table.

Fitted statistics are one-row (or one-row-per-key) aggregates joined back to
the rows, so a fit is a single pass and applying it never moves rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadrante.functions.calendar import calendar_parts, cyclical, parse_hour
from cuadrante.functions.numeric import present, split_hash, split_label
from cuadrante.operators.joins import bounded_broadcast
from cuadrante.session import cut_lineage

SPLIT_CUTS_60_20_20 = [(0.6, "entrenamiento"), (0.8, "validacion")]
SPLIT_LAST = "prueba"


def usable(df: DataFrame, lat: str = "latitud", lon: str = "longitud",
           date: str = "fecha_hecho") -> DataFrame:
    """Rows with both coordinates (not null, not NaN) and a date."""
    return df.filter(present(lat) & present(lon) & F.col(date).isNotNull())


def random_split(df: DataFrame, id_col: str, cuts=SPLIT_CUTS_60_20_20, last: str = SPLIT_LAST,
                 seed: int = 42, split: str = "split", keep_hash: str | None = None) -> DataFrame:
    """Seeded hash split: depends only on the id, so rows sharing an id share
    a split and the result ignores row order and partitioning."""
    h = split_hash(id_col, seed)
    out = df.withColumn("_h", h).withColumn(split, split_label(F.col("_h"), cuts, last))
    return out.withColumnRenamed("_h", keep_hash) if keep_hash else out.drop("_h")


def _stats(df: DataFrame, cols: Sequence[str], fit_filter: Column | None, ddof: int):
    src = df.filter(fit_filter) if fit_filter is not None else df
    sd = F.stddev_samp if ddof == 1 else F.stddev_pop
    return src.agg(*[F.avg(c).alias(f"_mu_{c}") for c in cols],
                   *[sd(c).alias(f"_sd_{c}") for c in cols])


def standardize(df: DataFrame, cols: Sequence[str], suffix: str = "_z", ddof: int = 1,
                fit_filter: Column | None = None) -> DataFrame:
    """(x − mean)/deviation with statistics fitted on ``fit_filter`` rows
    (all rows by default); a zero deviation gives 0.  ``ddof`` 1 is the
    sample deviation, 0 the population one."""
    stats = _stats(df, cols, fit_filter, ddof)
    joined = df.crossJoin(stats)
    out = joined.withColumns({
        f"{c}{suffix}": F.when(F.col(f"_sd_{c}") == 0, F.lit(0.0))
                         .otherwise(F.try_divide(F.col(c) - F.col(f"_mu_{c}"), F.col(f"_sd_{c}")))
        for c in cols})
    return out.drop(*[f"_mu_{c}" for c in cols], *[f"_sd_{c}" for c in cols])


def minmax_bounds(df: DataFrame, col: str, fit_filter: Column | None = None,
                  keys: Sequence[str] = ()) -> DataFrame:
    src = df.filter(fit_filter) if fit_filter is not None else df
    return src.groupBy(*keys).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))


def minmax_scale(df: DataFrame, col: str, name: str, fit_filter: Column | None = None,
                 keys: Sequence[str] = (), keep_bounds: bool = False) -> DataFrame:
    """(x − lo)/(hi − lo) with bounds fitted on ``fit_filter`` rows per key;
    0 when hi = lo.  Values outside the fitted range fall outside [0, 1]."""
    b = minmax_bounds(df, col, fit_filter, keys)
    joined = df.crossJoin(b) if not keys else df.join(b, list(keys))
    out = joined.withColumn(name, F.when(F.col("_hi") == F.col("_lo"), F.lit(0.0))
                            .otherwise((F.col(col) - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))))
    return out if keep_bounds else out.drop("_lo", "_hi")


def minmax_inverse(df: DataFrame, scaled: str, name: str) -> DataFrame:
    """Map scaled values back with the ``_lo``/``_hi`` bounds kept on the rows."""
    return df.withColumn(name, F.col("_lo") + F.col(scaled) * (F.col("_hi") - F.col("_lo")))


def equal_width_bins(df: DataFrame, cols: dict[str, str], bins: int = 50,
                     right_closed: bool = True) -> DataFrame:
    """Bin each column over its range into ``bins`` equal widths.

    Right-closed: ceil((x − lo)/w) − 1, raised to 0, capped at bins − 1 (the
    minimum falls in bin 0).  Left-closed: floor((x − lo)/w), the maximum in
    the last bin.  All values give 0 when lo = hi."""
    stats = df.agg(*[F.min(c).alias(f"_lo_{c}") for c in cols],
                   *[F.max(c).alias(f"_hi_{c}") for c in cols])
    joined = df.crossJoin(stats)
    exprs = {}
    for c, name in cols.items():
        lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        w = (hi - lo) / bins
        raw = (F.ceil((F.col(c) - lo) / w) - 1) if right_closed else F.floor((F.col(c) - lo) / w)
        exprs[name] = F.when(hi == lo, F.lit(0)).otherwise(
            F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))).cast("int")
    return joined.withColumns(exprs).drop(*[f"_lo_{c}" for c in cols], *[f"_hi_{c}" for c in cols])


def frequency_encode(df: DataFrame, col: str, name: str = "densidad",
                     norm: str | None = "densidad_norm") -> DataFrame:
    """Attach each row's group size (null key gives null) and its min-max
    scaled value.  Group sizes are an aggregate joined back, not a window
    over the raw rows, so a hot key does not land in one task."""
    counts = cut_lineage(df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name)))
    out = df.join(bounded_broadcast(counts), col, "left")
    if norm:
        b = counts.agg(F.min(name).alias("_lo"), F.max(name).alias("_hi"))
        out = out.crossJoin(b).withColumn(
            norm, F.when(F.col(name).isNull(), F.lit(None).cast("double"))
                   .when(F.col("_hi") == F.col("_lo"), F.lit(0.0))
                   .otherwise((F.col(name) - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))) \
            .drop("_lo", "_hi")
    return out


def label_dictionary(df: DataFrame, cols: Sequence[str], unknown: str = "UNKNOWN") -> DataFrame:
    """Code tables (columna, valor, codigo): nulls become ``unknown``,
    distinct values are numbered from 0 in code-point order; a column that
    is null on every row is skipped."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("columna"),
                 F.coalesce(F.col(c).cast("string"), F.lit(unknown)).alias("valor"),
                 F.col(c).isNotNull().alias("_real"))
        for i, c in enumerate(cols)])))
    values = long.groupBy("_pos", "columna", "valor").agg(F.max("_real").alias("_real"))
    keep = values.groupBy("_pos").agg(F.max("_real").alias("_any")).filter("_any")
    from cuadrante.operators.ranking import rank_global
    ranked = rank_global(values.join(keep.select("_pos"), "_pos", "left_semi"),
                         ["valor"], [F.col("valor").asc()], keys=["_pos"], rank="_rank")
    return ranked.select("columna", "valor", (F.col("_rank") - 1).cast("int").alias("codigo"))


def apply_codes(df: DataFrame, dictionary: DataFrame, cols: Sequence[str],
                suffix: str = "_encoded", unknown: str = "UNKNOWN") -> DataFrame:
    """Replace text by its code from a :func:`label_dictionary` table.
    Unseen values get null; each column's dictionary is broadcast behind a
    size check."""
    out = df
    for c in cols:
        d = dictionary.filter(F.col("columna") == c).select(
            F.col("valor").alias(f"_v_{c}"), F.col("codigo").alias(f"{c}{suffix}"))
        d = bounded_broadcast(d)
        out = out.join(d, F.coalesce(out[c].cast("string"), F.lit(unknown)) == d[f"_v_{c}"], "left") \
                 .drop(f"_v_{c}")
    return out


def frequency_index(df: DataFrame, col: str, name: str = "indice") -> DataFrame:
    """Codes by descending frequency, ties by value, from 0."""
    from cuadrante.operators.ranking import frequency_order, rank_global, value_counts
    counts = value_counts(df, col)
    ranked = rank_global(counts, [col], frequency_order(col), rank="_rank")
    return ranked.select(col, "n", (F.col("_rank") - 1).cast("int").alias(name))


def levels(df: DataFrame, col: str, by: str = "value", keep_last: bool = True, unknown: str = "UNKNOWN") -> DataFrame:
    """One row with ``niveles``, the list of a text column's distinct values, in
    code point order or, with ``by="frequency"``, by descending row count.  A
    null counts as ``unknown``.  Without ``keep_last`` the last one is left out."""
    counts = df.groupBy(F.coalesce(F.col(col).cast("string"), F.lit(unknown)).alias("valor")).agg(F.count(F.lit(1)).alias("n"))
    place = F.lit(0) if by == "value" else -F.col("n")
    ordered = counts.agg(F.array_sort(F.collect_list(F.struct(place.alias("a"), F.col("valor").alias("b")))).alias("l"))
    last = F.size("l") - (0 if keep_last else 1)
    return ordered.select(F.slice("l.b", F.lit(1), F.greatest(last, F.lit(0))).alias("niveles"))


def one_hot(df: DataFrame, col: str, name: str, fitted: DataFrame | None = None, unknown: str = "UNKNOWN", **how) -> DataFrame:
    """Add ``name``, one 0/1 element for each of the column's :func:`levels`.

    ``fitted`` gives the levels of another table, such as the training rows;
    values that it lacks, like a level left out, hold only zeros."""
    known = fitted if fitted is not None else levels(df, col, unknown=unknown, **how)
    value = F.coalesce(F.col(col).cast("string"), F.lit(unknown))
    return df.crossJoin(F.broadcast(known)).withColumn(name, F.transform("niveles", lambda x: (x == value).cast("int"))).drop("niveles")


def incident_feature_exprs(date: str = "fecha_hecho", time: str = "hora_hecho") -> dict[str, Column]:
    """Calendar and hour features of an incident row."""
    parts = calendar_parts(date)
    hour = parse_hour(time)
    hs, hc = cyclical(hour, 24)
    return {**parts, "hora": hour, "hora_sin": hs, "hora_cos": hc}


def target_encode(df: DataFrame, cols: Sequence[str], label: str, fit_filter: Column,
                  smoothing: float = 10.0, top_classes: DataFrame | None = None) -> DataFrame:
    """Encode categories by their training-split class rates.

    For each category value c and class k: (count(c, k) + a·p_k) / (count(c) + a),
    where p_k is the class's training share and a the smoothing weight.  One
    column per (column, class) in long form: (columna, valor, clase, tasa);
    join it back to rows by (columna, valor)."""
    train = df.filter(fit_filter)
    prior = train.groupBy(label).agg(F.count(F.lit(1)).alias("_nk"))
    total = train.agg(F.count(F.lit(1)).alias("_n"))
    prior = prior.crossJoin(total).select(F.col(label).alias("clase"), (F.col("_nk") / F.col("_n")).alias("_p"))
    long = train.select(F.col(label).alias("clase"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("columna"), F.col(c).cast("string").alias("valor")) for c in cols])))
    pair = long.groupBy("columna", "valor", "clase").agg(F.count(F.lit(1)).alias("_nck"))
    per_value = long.groupBy("columna", "valor").agg(F.count(F.lit(1)).alias("_nc"))
    grid = per_value.crossJoin(bounded_broadcast(prior))
    # Missing values are a category like any other, so keys match null-safely.
    on = [F.col(f"g.{c}").eqNullSafe(F.col(f"p.{c}")) for c in ("columna", "valor", "clase")]
    return (grid.alias("g").join(pair.alias("p"), on, "left")
                .select("g.columna", "g.valor", "g.clase",
                        ((F.coalesce(F.col("_nck"), F.lit(0)) + smoothing * F.col("_p")) /
                         (F.col("_nc") + smoothing)).alias("tasa"),
                        F.col("_nc").alias("casos")))


def rebalance(df: DataFrame, label: str, id_col: str, target: int | None = None,
              seed: int = 42) -> DataFrame:
    """Resample every class to ``target`` rows (default: the median class
    size).  Larger classes keep the rows with the smallest seeded id hash
    below a per-class rate (hash undersampling, no sort); smaller classes are
    repeated whole ⌊target/n⌋ times plus a hashed share of one more copy.
    Each output row records its ``copia`` number; class counts are exact in
    expectation, not exactly equal."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    if target is None:
        tgt = counts.agg(F.percentile("_n", 0.5).alias("_t"))
    else:
        tgt = counts.agg(F.lit(float(target)).alias("_t"))
    rates = counts.crossJoin(tgt).select(label, (F.col("_t") / F.col("_n")).alias("_rate"))
    joined = df.join(bounded_broadcast(rates), label)
    # A hash of its own: rows that a seeded split chose have only some of the
    # split's hash values.
    u = F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(1 << 32)) / F.lit(float(2 ** 32))
    whole = F.floor(F.col("_rate")).cast("int")
    frac = F.col("_rate") - whole
    copies = F.when(F.col("_rate") >= 1,
                    whole + F.when(u < frac, 1).otherwise(0)).otherwise(F.when(u < F.col("_rate"), 1).otherwise(0))
    out = joined.withColumn("_copies", copies).filter(F.col("_copies") > 0)
    return out.select(*df.columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copia"))


def decode_codes(df: DataFrame, dictionary: DataFrame, column: str, code_col: str,
                 name: str | None = None) -> DataFrame:
    """Map integer codes back to the text of a :func:`label_dictionary`
    column (the inverse of :func:`apply_codes`)."""
    d = dictionary.filter(F.col("columna") == column).select(
        F.col("codigo").alias("_code"), F.col("valor").alias(name or f"{column}_texto"))
    d = bounded_broadcast(d)
    return df.join(d, df[code_col] == d["_code"], "left").drop("_code")
