SELECT site_id, cutoff,
    count(*) FILTER (is_training) AS n_train, count(y) FILTER (is_training) AS n_train_observed,
    count(*) FILTER (NOT is_training) AS n_test, count(y) FILTER (NOT is_training) AS n_test_observed
FROM {{fold_rows}}
GROUP BY ALL
