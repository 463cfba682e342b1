"""The published star schema has no reference that leads nowhere."""

from marquee.plans.star import LOOKUPS, publish_star


def test_references_resolve(spark, small, scratch):
    sizes = {r.table_name: r for r in publish_star(spark, small, scratch).collect()}
    read = {name: spark.read.parquet(f"{scratch}/{name}") for name in sizes}
    assert len(sizes) == 14 and all(sizes[n].row_count == t.count() > 0 for n, t in read.items())
    for name in LOOKUPS.values():
        assert read[f"movie_{name}"].join(read[name], "code", "left_anti").isEmpty()
    for name in ["movie_cast", "movie_crew"]:
        assert read[name].join(read["people"], "person_id", "left_anti").isEmpty()
        assert sizes[name].unresolved > 0 and read[name].distinct().count() == sizes[name].row_count
    for name in [n for n in sizes if n.startswith("movie_")]:
        assert read[name].join(read["movies"], "movie_id", "left_anti").isEmpty()
    assert {n for n, r in sizes.items() if r.unresolved} == {"movie_cast", "movie_crew"}
