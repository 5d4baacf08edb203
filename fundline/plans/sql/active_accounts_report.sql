-- active accounts report
WITH act AS (SELECT * FROM funds WHERE status = 'ACTP' AND sub_fund_indicator = 'F'),
ent AS (SELECT fund, e.lei AS lei FROM (SELECT fund, unnest(entity_ids) AS e FROM act) WHERE e.code_type = 'PORTFOLIO'),
cls AS (SELECT fund, isin FROM share_classes WHERE class_code = 'A' AND end_date > DATE '2026-06-29')
SELECT a.fund, a.name, e.lei, c.isin FROM act a LEFT JOIN ent e ON a.fund = e.fund LEFT JOIN cls c ON a.fund = c.fund
