WITH {funnel_ctes}
SELECT * FROM curated
