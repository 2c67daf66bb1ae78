-- uses: stage_flow_pairs, rated_flow_readings
SELECT site_id, ts, stage, flow, flow_est, flow_est / flow AS flow_ratio
FROM stage_flow_pairs JOIN rated_flow_readings USING (site_id, ts, stage)
