"""Reading export files."""

from ledgerline.sources.tables import read_csv_text


def test_blank_cells_and_quoted_newlines_stay(spark, tmp_path):
    file = tmp_path / "export.csv"
    file.write_text('a,b,c\n1,,"x\ny"\n"",2,"say ""hi"""\n')
    rows = [tuple(r) for r in read_csv_text(spark, str(file), ["a", "b", "c"]).collect()]
    assert rows == [("1", "", "x\ny"), ("", "2", 'say "hi"')]
