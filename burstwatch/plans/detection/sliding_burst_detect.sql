SELECT * FROM ($burst_frames)
