SELECT uid, count(*) AS spells,
       floor(avg(holdday) * 100 + 0.5) / 100 AS holdday_avg,
       max(holdday) AS holdday_max
FROM ({{holding_spells}})
GROUP BY uid
