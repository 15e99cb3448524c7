import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Builds a documents table from texts; ids count from zero unless given as pairs."""

    def build(rows):
        pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
        return spark.createDataFrame([(i, t, "en", "made-up", None if t is None else len(t)) for i, t in pairs], SCHEMA)

    return build


@pytest.fixture()
def tables(tmp_path):
    """Writes tables to a folder as jobs expect them."""

    def write(**frames):
        for name, frame in frames.items():
            frame.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write
