SELECT * FROM ($burst_frames) QUALIFY anchor_time = max(anchor_time) OVER (PARTITION BY ip)
