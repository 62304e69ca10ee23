SELECT "timestamp", zone, fuel, mw FROM G
UNPIVOT (mw FOR fuel IN (solar_mw AS 'solar', wind_onshore_mw AS 'wind_onshore', wind_offshore_mw AS 'wind_offshore',
                         gas_mw AS 'gas', hard_coal_mw AS 'hard_coal', nuclear_mw AS 'nuclear'))
