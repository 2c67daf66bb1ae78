-- uses: rated_flow_readings, official_rating_stages
SELECT r.site_id, r.ts, r.stage,
       if(r.stage > 0 AND lo.stage IS NOT NULL AND hi.stage IS NOT NULL, 'table', 'formula')
           AS method,
       CASE WHEN method = 'formula' THEN r.flow_est
            WHEN lo.stage = r.stage THEN lo.flow
            ELSE lo.flow + (hi.flow - lo.flow) * (r.stage - lo.stage) / (hi.stage - lo.stage)
       END AS flow_est
FROM rated_flow_readings r
ASOF LEFT JOIN official_rating_stages lo ON r.site_id = lo.site_id AND r.stage >= lo.stage
ASOF LEFT JOIN official_rating_stages hi ON r.site_id = hi.site_id AND r.stage <= hi.stage
