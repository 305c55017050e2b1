-- The thirteen ratio inputs of the screen.
SELECT ticker, fiscal_year,
       max(amount) FILTER (metric_key = 'BOOKVALUEPERSHARE*1') AS bvps,
       max(amount) FILTER (metric_key = 'SHORT-TERMDEBT1') AS st_debt,
       max(amount) FILTER (metric_key = 'LONG-TERMDEBT1') AS lt_debt,
       max(amount) FILTER (metric_key = 'EARNINGSPERSHARE1') AS eps,
       max(amount) FILTER (metric_key = 'TOTALCURRENTLIABILITIES1') AS current_liabilities,
       max(amount) FILTER (metric_key = 'RETURNONASSETS%1') AS roa,
       max(amount) FILTER (metric_key = 'OPERATINGCASHFLOWMIL1') AS ocf,
       max(amount) FILTER (metric_key = 'NETINCOMEMIL1') AS net_income,
       max(amount) FILTER (metric_key = 'CURRENTRATIO1') AS current_ratio,
       max(amount) FILTER (metric_key = 'SHARESMIL1') AS shares_mil,
       max(amount) FILTER (metric_key = 'GROSSMARGIN%1') AS gross_margin,
       max(amount) FILTER (metric_key = 'ASSETTURNOVER1') AS asset_turnover,
       max(amount) FILTER (metric_key = 'RETURNONINVESTEDCAPITAL%1') AS roic
FROM ${ratio_metrics}
GROUP BY ALL
