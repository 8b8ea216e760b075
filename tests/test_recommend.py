"""Recommendations against a brute-force computation; the model on held-out customers."""

from collections import defaultdict

from fundlens.plans import jobs


def test_recommendations_match_brute_force(spark, sf001):
    f = jobs.features(spark, sf001)
    got = {(r.uid, r.rank): (r.fund_code, round(r.score, 9))
           for r in jobs.fund_recommendation_topn_job(spark, sf001).collect()}
    prefs = [(r.uid, r.tag_type, r.score) for r in f.tag_affinity.collect() if r.score > 0]
    from fundlens.operators.affinity import current_tags
    tags = [(r.code, r.tag_value, r.tag_type, float(r.weight) if r.weight is not None else None)
            for r in current_tags(f.src.instrument_tags, f.p.as_of).where("species_type = 'fund'").collect()]
    rejected = {r.uid for r in jobs.marketing_rejects(f).collect()}
    seen = {(r.uid, r.fund_code) for r in f.latest_purchases.collect()}
    from fundlens.operators.fund_types import held_funds_on
    seen |= {(r.uid, r.fund_code) for r in held_funds_on(f.src.fund_holdings, f.p.as_of).collect()}
    funds_of = defaultdict(list)
    for code, value, kind, weight in tags:
        if code != "863001":
            funds_of[f"{value}#{kind}" if value is not None else kind].append((code, weight))
    score = defaultdict(float)
    for uid, tag, s in prefs:
        if uid in rejected:
            continue
        for code, weight in funds_of.get(tag, []):
            score[(uid, code)] += s * weight if weight is not None else 0.0
    per = defaultdict(list)
    for (uid, code), s in score.items():
        if (uid, code) not in seen:
            per[uid].append((-s, code))
    want = {}
    for uid, items in per.items():
        for rank, (neg, code) in enumerate(sorted(items)[:5], start=1):
            want[(uid, rank)] = (code, round(-neg, 9))
    assert set(got) == set(want)
    assert all(got[k][0] == want[k][0] or abs(got[k][1] - want[k][1]) < 1e-9 for k in got)


def test_propensity_model_scores_every_customer_once(spark, sf001):
    rows = jobs.purchase_propensity_model_job(spark, sf001).collect()
    assert len({r.uid for r in rows}) == len(rows) > 0
    assert all(0.0 <= r.propensity <= 1.0 for r in rows)
    assert rows[0].holdout_auc is not None and rows[0].holdout_auc > 0.5
