from chatterlens.plans import comments, dashboard
from data_folders import data_dir


def test_panels_do_not_depend_on_rescoring(spark):
    d = data_dir("sf0.01")
    jobs = (dashboard.slice_summary_job, dashboard.sentiment_share_all_countries_job, dashboard.positive_by_country_job)
    before = [sorted(map(str, job(spark, d).collect())) for job in jobs]
    comments.rescore_and_relabel_history_job(spark, d).count()
    assert any(before) and [sorted(map(str, job(spark, d).collect())) for job in jobs] == before
