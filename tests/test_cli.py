import pandas as pd
import pytest

from maltmatch.cli import BATCH_JOBS, main
from maltmatch.sources.tables import OutputDirectory
from tests.helpers import assert_same_rows, to_pandas

REVIEWS_CSV = """\
beerid,beer_name,review_profilename,review_overall,review_aroma,review_palate,review_taste,\
review_appearance
10,"Kölsch, ""Dry""\",user_b,5,5,5,5,5
2,Plain Lager,user_a,4,3,4,5,1
9,Harbour Pale,user_a,3,3,3,3,3
10,Renamed Later,user_b,2,2,2,2,2
2,Plain Lager,user_c,4,3,4,5,5
9,Harbour Pale,user_d,0,0,0,0,0
"""


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str, out: str = "out") -> OutputDirectory:
        main([*command.split(), "--out", str(tmp_path / out)], spark)
        return OutputDirectory(spark, str(tmp_path / out))

    return run_command


def test_item_based_accepts_weight_and_user_options(run, tmp_path):
    (tmp_path / "ratings").write_text(
        "4,4,4,4,4,1,10\n4,4,4,4,4,1,20\n5,1,1,1,3,2,10\n"
    )
    (tmp_path / "catalog").write_text("20,Stout\n")
    weights = "--aroma 0 --appearance 0 --palate 0 --taste 2"
    run(f"item-based {tmp_path}/ratings {tmp_path}/catalog --user 2 {weights}")
    assert (tmp_path / "out/item_list.csv").read_text() == "Stout,4.0\n"


def test_factorized_trains_on_latest_positive_ratings(run, tmp_path):
    (tmp_path / "reviews").write_text(REVIEWS_CSV, "latin-1")
    output = run(
        f"factorized {tmp_path}/reviews --profile user_a --epochs 7 --exclude-seen"
    )
    assert (tmp_path / "out/factor_list.txt").read_text("utf-8") == 'Kölsch, "Dry"\n'
    model = to_pandas(output.table("factor_model").read())
    assert set(model.id) == {"user_a", "user_b", "user_c", "2", "9", "10"}
    assert model.global_mean[0] == pytest.approx(2.75)
    assert_same_rows(
        output.table("training_errors").read().select("epoch", "n"), [(4, 4), (6, 4)]
    )


def test_only_user_flag_scores_single_user(run, tmp_path):
    (tmp_path / "ratings").write_text(
        "4,4,4,4,4,1,10\n4,4,4,4,4,1,20\n3,3,3,3,3,2,10\n"
    )
    (tmp_path / "catalog").write_text("20,Stout\n")
    output = run(
        f"item-based {tmp_path}/ratings {tmp_path}/catalog --user 2 --only-user"
    )
    assert (tmp_path / "out/item_list.csv").read_text() == "Stout,3.0\n"
    assert not output.table("item_lists").exists()


def test_serves_recommendations_from_saved_model(run, odd_dir, tmp_path):
    (tmp_path / "reviews").write_text(REVIEWS_CSV, "latin-1")
    train_output = run(f"factorized {tmp_path}/reviews --epochs 3")
    model_path = train_output.table("factor_model").path
    expected = train_output.table("factor_lists").read()
    batch_output = run(
        f"run top_n_factorized {odd_dir} --model {model_path}", out="served"
    )
    recs_df = batch_output.table("factor_lists").read()
    assert_same_rows(
        recs_df.drop("beer_name"), expected.drop("beer_name", "train_rmse").toArrow()
    )

    profile_output = run(f"serve {model_path} {odd_dir} --profile user_a", out="alone")
    assert (
        len((tmp_path / "alone/factor_list.txt").read_text("utf-8").splitlines()) == 3
    )
    assert not profile_output.table("factor_lists").exists()


def test_job_output_is_published_and_exports_to_csv(run, odd_dir, tmp_path):
    run(f"run audit_rating_quality {odd_dir}")
    run(f"export {tmp_path}/out/audit_rating_quality --format csv", out="plain")
    [csv_path] = (tmp_path / "plain").glob("*.csv")
    assert len(pd.read_csv(csv_path).drop_duplicates(["source", "field"])) == 14


def test_stream_processes_available_files(run, tmp_path):
    (tmp_path / "rating_lines").mkdir()
    (tmp_path / "rating_lines/new").write_text("4,4,4,4,4,1,10\n")
    output = run(f"stream rating-files {tmp_path}")
    assert_same_rows(output.table("beer_totals").read(), [("10", 1, 4.0)])


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"\n{name}\n    " in help_text for name in BATCH_JOBS)
