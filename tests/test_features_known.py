"""Known answers and boundaries of the per-series features."""

import datetime as dt
import math

import pytest

from panelcast.operators import features as FT

START = dt.date(2024, 1, 7)


def panel(spark, series: dict):
    data = [(sid, START + dt.timedelta(days=7 * i), float(v)) for sid, vals in series.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(data, "unique_id string, ds date, y double")


def test_intermittency_classes(spark):
    p = panel(spark, {"s": [5, 5, 5, 5], "e": [1, 1, 1, 13], "i": [4, 4, 0, 4], "l": [0, 6, 0, 0, 6, 0], "z": [0, 0, 0, 0]})
    got = {r["unique_id"]: r for r in FT.intermittency(p).collect()}
    assert (got["s"]["adi"], got["s"]["cv2"], got["s"]["demand_class"]) == (1.0, 0.0, "Smooth")
    assert got["e"]["cv2"] == pytest.approx(1.6875) and got["e"]["demand_class"] == "Erratic"
    assert got["i"]["adi"] == 1.5 and got["i"]["cv2"] == pytest.approx(1 / 3) and got["i"]["demand_class"] == "Intermittent"
    assert got["l"]["adi"] == 3.0 and got["l"]["cv2"] == pytest.approx(2.0) and got["l"]["demand_class"] == "Lumpy"
    assert got["z"]["adi"] == 4.0 and got["z"]["cv2"] is None and got["z"]["demand_class"] == "Lumpy"


def test_population_moments(spark):
    vals = [1, 2, 4, 9, 20] * 2
    p = panel(spark, {"x": vals})
    r = FT.distribution_shape(p).collect()[0]
    assert r["skewness"] == pytest.approx(0.999603, abs=1e-6)
    assert r["kurtosis"] == pytest.approx(-0.526142, abs=1e-6)


def test_switch_on_at_ten_positives(spark):
    p = panel(spark, {"nine": list(range(1, 10)), "ten": list(range(1, 11))})
    shape = {r["unique_id"]: r for r in FT.distribution_shape(p).collect()}
    assert shape["nine"]["skewness"] is None and shape["ten"]["skewness"] is not None
    out = {r["unique_id"]: r for r in FT.iqr_outliers(p).collect()}
    assert out["nine"]["n_outliers"] == 0 and out["nine"]["has_outliers"] is False


def test_length_boundaries(spark):
    wave = [10 + 5 * math.sin(i) + (i % 3) for i in range(62)]
    p = panel(spark, {"short": wave[:61], "long": wave})
    acf = {r["unique_id"]: r for r in FT.autocorrelation(p).collect()}
    assert acf["short"]["acf_lag1"] is None and acf["long"]["acf_lag1"] is not None
    lv = {r["unique_id"]: r for r in FT.level_volatility(panel(spark, {"a": wave[:51], "b": wave[:52]})).collect()}
    assert lv["a"]["level_var_corr"] is None and lv["b"]["level_var_corr"] is not None


def test_permutation_entropy_extremes(spark):
    p = panel(spark, {"up": list(range(20)), "flat": [3] * 20, "two": [1, 2]})
    got = {r["unique_id"]: r["permutation_entropy"] for r in FT.permutation_entropy(p).collect()}
    assert got["up"] == pytest.approx(0.0, abs=1e-12)
    assert got["flat"] == pytest.approx(0.0, abs=1e-12)
    assert got["two"] is None


def test_strength_band_labels(spark):
    df = spark.createDataFrame([(None,), (0.1,), (0.3,), (0.59,), (0.6,)], "x double")
    labels = [r[0] for r in df.select(FT.strength_band(df.x)).collect()]
    assert labels == ["unknown", "weak", "moderate", "moderate", "strong"]
