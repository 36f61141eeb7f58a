"""The best crops of each cell and month equal those found by scoring every pair of crop and matrix row."""

import pytest
from pyspark.sql import functions as F

from agrocube.plans import matrix as matrix_plan
from agrocube.plans import model as M
from agrocube.plans import suitability as S


@pytest.fixture(scope="module")
def fitted(spark, sf001, tmp_path_factory):
    matrix = matrix_plan.matrix_table(spark, sf001).checkpoint()
    rows, names, out = M._training(spark, sf001, matrix)
    model = M.fit_presence_model(rows, names, trees=12)
    path = str(tmp_path_factory.mktemp("forest") / "trees")
    model.stages[-1].save(path)
    crops = spark.read.parquet(f"{out}/crop_features_keyed")
    few = matrix.orderBy("time", "lat", "lon").limit(40).checkpoint()
    # Made up for the test: a second row of some keys, and a place without any feature.
    odd = few.limit(5).withColumn("Temp", F.col("Temp") + 30).unionByName(
        few.limit(1).select(F.col("time"), F.lit(1.5).alias("lat"), F.lit(2.5).alias("lon"),
                            *[F.lit(None).cast(t).alias(c) for c, t in few.dtypes if c not in S.KEYS]))
    return model, S.read_forest(spark, path), few.unionByName(odd).checkpoint(), crops, names


def by_every_pair(fitted, k):
    model, _, matrix, crops, names = fitted
    pairs = matrix.withColumn("survey_id", F.monotonically_increasing_id()).crossJoin(crops).withColumn("grown", F.lit(0))
    scored = model.transform(M.prepare(pairs, names)).select(*S.KEYS, "ecoportcode", M.vector_to_array("probability")[1].alias("p"))
    table = scored.toPandas().groupby([*S.KEYS, "ecoportcode"], as_index=False)["p"].mean()
    return {key: dict(zip(rows["ecoportcode"], rows["p"])) for key, rows in table.groupby(S.KEYS)}


@pytest.mark.parametrize("per_pass", [4096, 7])
def test_equals_scoring_every_pair(fitted, per_pass):
    model, forest, matrix, crops, _ = fitted
    expected = by_every_pair(fitted, 10)
    found = S.most_suitable_crops(model, forest, matrix, crops, crops_per_pass=per_pass).toPandas()
    assert found.columns.tolist() == [*S.KEYS, "rank", "ecoportcode", "score"]
    groups = dict(list(found.sort_values("rank").groupby(S.KEYS)))
    assert groups.keys() == expected.keys()
    for key, rows in groups.items():
        every = expected[key]
        assert rows["rank"].tolist() == list(range(1, min(10, len(every)) + 1))
        assert rows["ecoportcode"].is_unique
        assert rows["score"].tolist() == pytest.approx(sorted(every.values(), reverse=True)[:10], abs=1e-12)
        assert rows["score"].tolist() == pytest.approx([every[c] for c in rows["ecoportcode"]], abs=1e-12)
        order = list(zip(-rows["score"], rows["ecoportcode"]))
        assert order == sorted(order)


def test_fewer_crops_than_wanted_and_none(fitted):
    model, forest, matrix, crops, _ = fitted
    three = crops.orderBy("ecoportcode").limit(3)
    places = matrix.select(*S.KEYS).distinct().count()
    assert S.most_suitable_crops(model, forest, matrix, three).count() == 3 * places
    assert S.most_suitable_crops(model, forest, matrix, crops.limit(0)).count() == 0
    assert S.most_suitable_crops(model, forest, matrix.limit(0), crops).count() == 0
