SELECT * FROM ($forward_frames)
