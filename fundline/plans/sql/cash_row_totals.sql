-- cash row totals
SELECT fund, position_date, position_time, CAST((traded_capital_cash - unsettled_capital_long + management_fees_capital + short_term_investment + term_deposits_short + spot_fx + closed_forward_fx_short - estimated_distributions + collateral_received + traded_income_cash - unsettled_income) AS DECIMAL(20,2)) AS investable, CAST((unsettled_capital_long + traded_margin_cash + debentures + loans + term_deposits_long + repos + pending_cash + contra_futures + closed_forward_fx_long + open_forward_fx + unidentified + accrued_int_securities + accrued_int_cash + collateral_paid + unsettled_income) AS DECIMAL(20,2)) AS uninvestable,
  CAST(CAST((traded_capital_cash - unsettled_capital_long + management_fees_capital + short_term_investment + term_deposits_short + spot_fx + closed_forward_fx_short - estimated_distributions + collateral_received + traded_income_cash - unsettled_income) AS DECIMAL(20,2)) + CAST((unsettled_capital_long + traded_margin_cash + debentures + loans + term_deposits_long + repos + pending_cash + contra_futures + closed_forward_fx_long + open_forward_fx + unidentified + accrued_int_securities + accrued_int_cash + collateral_paid + unsettled_income) AS DECIMAL(20,2)) AS DECIMAL(21,2)) AS total FROM cash_components
